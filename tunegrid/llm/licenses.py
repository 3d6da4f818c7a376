"""License detection by ordered signature rules.

Every rule is a regular expression over normalised words that starts with one
fixed keyword. A document's words look their rules up by keyword, so a text
without license vocabulary never meets a regular expression. Rules have three
levels: a machine-readable tag outranks a notice, which outranks a mere name. A
detection that lies inside another of the same or a higher level is suppressed
("Apache License, Version 2.0" reports no bare "Apache License" besides).
The plain names in ``BASE_PHRASES`` are always reported.

Defined cases: a NULL text is empty; rows that repeat an id and a text are one
document; detections with equal ends are kept from the first rule in order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.llm.words import text_key, word_array

#: Phrases that count wherever they stand, and their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Label, SPDX tag in words, and a pattern of the names in running text.
LICENSES = [
    ("mit", "mit", r"(mit|expat) (open source )?licen[cs]e"),
    ("mit-0", "mit 0", r"mit no attribution( licen[cs]e)?"),
    ("apache-1.1", "apache 1 1", r"apache (software )?licen[cs]e (version |v ?)?1 1"),
    ("apache-2.0", "apache 2 0", r"apache (software )?(licen[cs]e )?(version |v ?)?2( 0)?( licen[cs]e)?"),
    ("gpl-1.0", "gpl 1 0", r"(gnu )?general public licen[cs]e (version |v ?)1"),
    ("gpl-2.0", "gpl 2 0", r"(gnu )?general public licen[cs]e (version |v ?)2"),
    ("gpl-3.0", "gpl 3 0", r"(gnu )?general public licen[cs]e (version |v ?)3"),
    ("lgpl-2.0", "lgpl 2 0", r"(gnu )?library general public licen[cs]e (version |v ?)2"),
    ("lgpl-2.1", "lgpl 2 1", r"(gnu )?lesser general public licen[cs]e (version |v ?)2 1"),
    ("lgpl-3.0", "lgpl 3 0", r"(gnu )?lesser general public licen[cs]e (version |v ?)3"),
    ("agpl-3.0", "agpl 3 0", r"(gnu )?affero general public licen[cs]e( (version |v ?)3)?"),
    ("gfdl-1.3", "gfdl 1 3", r"(gnu )?free documentation licen[cs]e( (version |v ?)1 3)?"),
    ("bsd-2-clause", "bsd 2 clause", r"(simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", "bsd 3 clause", r"(modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[cs]e"),
    ("bsd-4-clause", "bsd 4 clause", r"(original bsd|bsd 4 clause|4 clause bsd) licen[cs]e"),
    ("0bsd", "0bsd", r"(0bsd|zero clause bsd|bsd zero clause) licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"(zlib|zlib libpng) licen[cs]e"),
    ("mpl-1.1", "mpl 1 1", r"(mozilla public licen[cs]e|mpl) (version |v ?)?1 1"),
    ("mpl-2.0", "mpl 2 0", r"(mozilla public licen[cs]e|mpl) (version |v ?)?2( 0)?"),
    ("epl-1.0", "epl 1 0", r"(eclipse public licen[cs]e|epl) (version |v ?)?1 0"),
    ("epl-2.0", "epl 2 0", r"(eclipse public licen[cs]e|epl) (version |v ?)?2 0"),
    ("cddl-1.0", "cddl 1 0", r"common development and distribution licen[cs]e( (version |v ?)?1 0)?"),
    ("cpl-1.0", "cpl 1 0", r"common public licen[cs]e( (version |v ?)?1 0)?"),
    ("eupl-1.2", "eupl 1 2", r"european union public licen[cs]e( (version |v ?)?1 2)?"),
    ("artistic-1.0", "artistic 1 0", r"artistic licen[cs]e (version |v ?)?1( 0)?"),
    ("artistic-2.0", "artistic 2 0", r"artistic licen[cs]e (version |v ?)?2( 0)?"),
    ("bsl-1.0", "bsl 1 0", r"boost software licen[cs]e( (version |v ?)?1 0)?"),
    ("psf-2.0", "psf 2 0", r"(python software foundation|psf) licen[cs]e( (version |v ?)?2)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("php-3.01", "php 3 01", r"php licen[cs]e( (version |v ?)?3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa open source licen[cs]e"),
    ("ms-pl", "ms pl", r"microsoft public licen[cs]e"),
    ("ms-rl", "ms rl", r"microsoft reciprocal licen[cs]e"),
    ("ofl-1.1", "ofl 1 1", r"(sil )?open font licen[cs]e( (version |v ?)?1 1)?"),
    ("odbl-1.0", "odbl 1 0", r"open (data commons open )?database licen[cs]e( (version |v ?)?1 0)?"),
    ("odc-by-1.0", "odc by 1 0", r"open data commons attribution licen[cs]e( (version |v ?)?1 0)?"),
    ("afl-3.0", "afl 3 0", r"academic free licen[cs]e( (version |v ?)?3 0)?"),
    ("osl-3.0", "osl 3 0", r"open software licen[cs]e( (version |v ?)?3 0)?"),
    ("upl-1.0", "upl 1 0", r"universal permissive licen[cs]e( (version |v ?)?1 0)?"),
    ("cecill-2.1", "cecill 2 1", r"cecill( free software)? licen[cs]e( (agreement )?(version |v ?)?2 1)?"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("cc0-1.0", "cc0 1 0", r"(cc0|creative commons zero)( (version |v ?)?1 0)?( universal)?"),
    ("cc-by-3.0", "cc by 3 0", r"(cc by|creative commons attribution)( licen[cs]e)? (version |v ?)?3 0"),
    ("cc-by-4.0", "cc by 4 0", r"(cc by|creative commons attribution)( licen[cs]e)? (version |v ?)?4 0"),
    ("cc-by-sa-3.0", "cc by sa 3 0",
     r"(cc by sa|creative commons attribution share ?alike)( licen[cs]e)? (version |v ?)?3 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0",
     r"(cc by sa|creative commons attribution share ?alike)( licen[cs]e)? (version |v ?)?4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0",
     r"(cc by nc|creative commons attribution non ?commercial)( licen[cs]e)? (version |v ?)?4 0"),
    ("cc-by-nd-4.0", "cc by nd 4 0",
     r"(cc by nd|creative commons attribution no ?derivatives)( licen[cs]e)? (version |v ?)?4 0"),
]

#: Short names, and names without a version: label and pattern.
SHORT_NAMES = [
    ("gpl", r"(gnu )?gpl"),
    ("gpl-2.0", r"(gnu )?gplv2( 0)?"),
    ("gpl-2.0", r"(gnu )?gpl (version |v ?)?2( 0)?"),
    ("gpl-3.0", r"(gnu )?gplv3( 0)?"),
    ("gpl-3.0", r"(gnu )?gpl (version |v ?)?3( 0)?"),
    ("lgpl", r"(gnu )?(lgpl|lesser general public licen[cs]e|library general public licen[cs]e)"),
    ("lgpl-2.1", r"(gnu )?lgplv2 1"),
    ("lgpl-2.1", r"(gnu )?lgpl (version |v ?)?2 1"),
    ("lgpl-3.0", r"(gnu )?lgplv3( 0)?"),
    ("lgpl-3.0", r"(gnu )?lgpl (version |v ?)?3( 0)?"),
    ("agpl-3.0", r"(gnu )?agplv3( 0)?"),
    ("agpl-3.0", r"(gnu )?agpl( (version |v ?)?3( 0)?)?"),
    ("bsd", r"bsd( style)? licen[cs]e"),
    ("mpl", r"mozilla public licen[cs]e"),
    ("epl", r"eclipse public licen[cs]e"),
    ("cddl-1.0", r"cddl( (version |v ?)?1 0)?"),
    ("eupl-1.2", r"eupl( (version |v ?)?1 2)?"),
    ("artistic", r"artistic licen[cs]e"),
    ("upl-1.0", r"universal permissive licen[cs]e upl( version 1 0)?"),
]

_GNU = "general public licen[cs]e as published by the free software foundation (either )?version"
#: Sentences of standard headers and full license texts, from a rare word on, and their labels.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", r"copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("apache-1.1", r"products derived from this software may not be called apache"),
    ("apache-2.0", r"apache org licenses license 2 0"),
    ("apache-2.0", r"unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache-2.0", r"grant of patent license subject to the terms and conditions of this license each contributor"),
    ("gpl", r"this program is free software you can redistribute it and or modify it"),
    ("gpl-1.0", rf"gnu {_GNU} 1"),
    ("gpl-2.0", rf"gnu {_GNU} 2"),
    ("gpl-2.0", r"licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", rf"gnu {_GNU} 3"),
    ("gpl-3.0", r"gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2.0", rf"gnu library {_GNU} 2"),
    ("lgpl-2.0", r"library general public license applies to some specially designated free software foundation"),
    ("lgpl-2.1", rf"gnu lesser {_GNU} 2 1"),
    ("lgpl-2.1", r"lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", rf"gnu lesser {_GNU} 3"),
    ("lgpl-3.0", r"incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3.0", rf"gnu affero {_GNU} 3"),
    ("agpl-3.0", r"gnu affero general public license is a free copyleft license"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", r"neither the name of( [^ ]+){1,8} nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", r"advertising materials mentioning features or use of this software must display"),
    ("isc", r"permission to use copy modify and (or )?distribute this software for any purpose"),
    ("0bsd", r"permission to use copy modify and or distribute this software for any purpose"
             r" with or without fee is hereby granted the software"),
    ("zlib", r"altered source versions must be plainly marked as such"),
    ("zlib", r"origin of this software must not be misrepresented"),
    ("mpl-2.0", r"source code form is subject to the terms of the mozilla public license (version |v ?)2 0"),
    ("mpl-1.1", r"contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", r"accompanying program is provided under the terms of this eclipse public license"),
    ("cpl-1.0", r"accompanying program is provided under the terms of this common public license"),
    ("artistic-1.0", r"intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", r"establishes the terms under which a given free software package may be copied"),
    ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("psf-2.0", r"psf is making python available to licensee on an as is basis"),
    ("php-3.01", r"includes php software freely available from"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose"
                   r" without fee and without a written agreement"),
    ("openssl", r"software developed by the openssl project for use in the openssl toolkit"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", r"fuck you want to public license"),
    ("ncsa", r"deal with the software without restriction"),
    ("ms-rl", r"reciprocal grants for any file you distribute that contains code from the software"),
    ("ofl-1.1", r"goals of the open font license ofl are to stimulate worldwide development"),
    ("odbl-1.0", r"open database license odbl is a license agreement intended to allow users to freely share"),
    ("upl-1.0", r"larger works to which the software is contributed by such licensors"),
    ("cc0-1.0", r"dedicated the work to the public domain by waiving all of his or her rights"),
    ("cc0-1.0", r"creativecommons org publicdomain zero 1 0"),
    ("cc-by-3.0", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa-3.0", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-nc-4.0", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nd-4.0", r"creativecommons org licenses by nd 4 0"),
    ("proprietary", r"all rights reserved"),
]

#: Verbs that open a notice ("licensed under the ...").
NOTICE_VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]

#: Confidence and rank of each level of rule.
TAG, NOTICE, NAME, BASE = (3, 1.0), (2, 0.9), (1, 0.7), (0, 0.5)
#: Words handed to a rule; longer than any signature.
CONTEXT = 24


def _first_words(pattern: str) -> list[str]:
    """The words a signature can start with: its leading alternatives, optional ones too."""
    words, rest = [], pattern
    while rest.startswith("("):
        group, rest = rest[1:].split(")", 1)
        words += [re.match(r"\w+", w)[0] for w in group.split("|")]
        if not rest.startswith("?"):
            return words
        rest = rest[1:].lstrip()
    return [*words, re.match(r"\w+", rest)[0]]


def rules() -> list[tuple]:
    """``(keyword, regex, label, level, confidence, rule_no)``, in order of priority."""
    found = []
    for label, tag, name in LICENSES:
        found.append(("spdx", f"spdx license identifier {tag}", label, *TAG))
    for label, name in [(label, name) for label, _, name in LICENSES] + SHORT_NAMES:
        found += [(verb, f"{verb} under (the )?(terms of )?(the )?({name})", label, *NOTICE)
                  for verb in NOTICE_VERBS]
        found += [(word, name, label, *NAME) for word in dict.fromkeys(_first_words(name))]
    found += [(text.split()[0], text, label, *NOTICE) for label, text in SENTENCES]
    found += [(text.split()[0], text, label, *BASE) for text, label in BASE_PHRASES.items()]
    found.sort(key=lambda r: -r[3])
    return [(*r, n) for n, r in enumerate(found)]


def rule_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(k, f"^(?:{regex})(?= |$)", *r) for k, regex, *r in rules()],
        "keyword string, regex string, label string, level int, confidence double, rule int")


def detect_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every detection, and a row without a label for each document.

    ``doc_id, text_key, n_words, start, end, label, level, confidence, suppressed``;
    ``start`` and ``end`` are word positions, ``end`` not included.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                        word_array(F.col(text_col)).alias("words"))
    places = words.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("start"))
    places = places.withColumn("keyword", F.get("words", F.col("start")))
    # The rules are constants of this module: a few hundred short rows.
    found = places.join(F.broadcast(rule_table(docs.sparkSession)), "keyword", "left").where(
        (F.col("start") < 0) | F.col("regex").isNotNull())
    context = F.array_join(F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, CONTEXT), " ")
    found = found.withColumn("match", F.when(
        F.col("start") >= 0, F.regexp_substr(context, F.col("regex")))).where(
        (F.col("start") < 0) | F.col("match").isNotNull())
    found = found.select(
        "doc_id", "text_key", F.size("words").alias("n_words"), "start",
        (F.col("start") + F.size(F.split("match", " "))).alias("end"),
        "label", "level", "confidence", "rule")

    # What starts earlier, or there and ends later, can contain a detection.
    before = Window.partitionBy("doc_id", "text_key").orderBy(
        "start", F.desc("end"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(*[
        F.when(F.col("level") == level,
               F.coalesce(F.max(F.when(F.col("level") >= level, F.col("end"))).over(before), F.lit(0)))
        for level in (NAME[0], NOTICE[0], TAG[0])])
    return found.withColumn("suppressed", F.coalesce(reach >= F.col("end"), F.lit(False))).drop("rule")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how often and where base phrases stand, labels, and a confidence.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    """
    found = detect_licenses(docs, id_col, text_col)
    base = F.col("level") == BASE[0]
    stays = F.col("label").isNotNull() & ~F.col("suppressed")
    names = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(keep, F.col("label")))), ",")
    return found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(stays).alias("labels"),
        F.coalesce(F.max(F.when(stays, F.col("confidence"))), F.lit(0.0)).alias("score"),
    ).drop("text_key")
