"""The operators built from DataFrame functions, against plain Python on small rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tunegrid.llm import chat_format, decontaminate, exact_dedup, jobs, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, words string, kept string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def docs_frame(spark, texts):
    """Rows with ids from 0 and columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, t, "w", None) for i, t in enumerate(texts)], DOCS)


SENTENCE = "One two, three FOUR five six seven eight nine ten eleven twelve thirteen fourteen É été"
ODD_TEXTS = [
    None, "", " \n", "x", SENTENCE, SENTENCE.upper(), "pre " + SENTENCE + " post", SENTENCE + " " + SENTENCE,
    "one two three", "short item here", "a short item here, a short item here", SENTENCE, "Ä ä 𝔘 emoji 😀",
    "lorem " * 5000 + SENTENCE, SENTENCE.replace("six", "6"),
]


def contamination_by_hand(texts, items):
    grams = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            grams.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    out = {}
    for doc, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in grams:
                    hit |= set(range(i, i + n))
                    found |= grams[g]
        out[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.mark.parametrize("block_windows", [2, 500_000])
def test_contamination_equals_search_by_hand(spark, block_windows):
    items = [(1, SENTENCE), (10, "short item"), (2, None), (3, "!!"), (4, "emoji 😀"),
             (5, "x y " + SENTENCE)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs_frame(spark, ODD_TEXTS), bench,
                                             block_windows=block_windows)
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in found.collect()}
    assert got == contamination_by_hand(ODD_TEXTS, items)


def test_contaminated_text_is_dropped_or_cut(spark):
    docs = docs_frame(spark, ["Keep this. " + SENTENCE + "; and this!", "clean", None])
    bench = spark.createDataFrame([(1, SENTENCE)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {1, 2}
    cut = decontaminate.cut_contaminated(docs, bench)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "Keep this; and this!", 1: "clean", 2: None}


def test_empty_tables(spark):
    docs = docs_frame(spark, ["x"]).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs, bench).count() == 0
    assert decontaminate.find_contamination(docs_frame(spark, ["x"]), bench).first().n_hit == 0
    assert licenses.license_report(docs).count() == 0
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
    assert chat_format.format_chats(spark.createDataFrame([], "id long, record string")).count() == 0


def test_base_phrases_equal_search_by_hand(spark):
    texts = [*ODD_TEXTS, "MIT License", "the mit-license; the Apache License, Version 2.0", "mit licenses",
             "GNU General Public License v3 general public license", "MIT LICENSE " * 300]
    got = {r.doc_id: r for r in licenses.license_report(docs_frame(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        w, at, labels = words(text), [], set()
        for phrase, label in licenses.BASE_PHRASES.items():
            p = phrase.split()
            here = [i for i in range(len(w)) if w[i:i + len(p)] == p]
            at += here
            labels |= {label} if here else set()
        r = got[doc]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("under the GNU Lesser General Public License version 2.1", "gpl,lgpl-2.1"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("Released under the terms of the Mozilla Public License 2.0", "mpl-2.0"),
    ("a licensed driver under apache skies", ""),
])
def test_license_signatures(spark, text, labels):
    assert licenses.license_report(docs_frame(spark, [text])).first().labels == labels


#: A usual way to name each license, or a sentence of its text.
LICENSE_TEXTS = {
    "mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
    "mit-0": "MIT No Attribution", "apache-1.1": "Apache Software License, Version 1.1",
    "apache-2.0": "http://www.apache.org/licenses/LICENSE-2.0", "gpl": "licensed under the GPL",
    "gpl-1.0": "GNU General Public License, v. 1", "gpl-2.0": "GNU GPL v2", "gpl-3.0": "GPLv3",
    "lgpl": "under the LGPL", "lgpl-2.0": "GNU Library General Public License v. 2",
    "lgpl-2.1": "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of",
    "lgpl-3.0": "LGPL-3.0", "agpl-3.0": "AGPLv3", "gfdl-1.3": "GNU Free Documentation License, v. 1.3",
    "bsd": "BSD License", "bsd-2-clause": "Simplified BSD License",
    "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse",
    "bsd-4-clause": "All advertising materials mentioning features or use of this software must display the following",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted. THE SOFTWARE IS PROVIDED",
    "isc": "ISC License", "zlib": "Altered source versions must be plainly marked as such", "mpl": "Mozilla Public License",
    "mpl-1.1": "MPL 1.1", "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl": "Eclipse Public License", "epl-1.0": "EPL v1.0", "epl-2.0": "Eclipse Public License v. 2.0", "cddl-1.0": "CDDL 1.0",
    "cpl-1.0": "Common Public License", "eupl-1.2": "Licensed under the EUPL", "artistic": "the Artistic License",
    "artistic-1.0": "Artistic License 1.0", "artistic-2.0": "Artistic License v. 2.0",
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "psf-2.0": "PSF is making Python available to Licensee on an \"AS IS\" basis", "ruby": "Ruby License",
    "php-3.01": "This product includes PHP software, freely available from", "postgresql": "PostgreSQL License",
    "openssl": "software developed by the OpenSSL Project for use in the OpenSSL Toolkit", "unlicense": "The Unlicense",
    "wtfpl": "WTFPL", "ncsa": "to deal with the Software without restriction", "ms-pl": "Microsoft Public License",
    "ms-rl": "Microsoft Reciprocal License", "ofl-1.1": "SIL Open Font License, v. 1.1", "odbl-1.0": "Open Database License",
    "odc-by-1.0": "Open Data Commons Attribution License", "afl-3.0": "Academic Free License v. 3.0",
    "osl-3.0": "Open Software License 3.0", "upl-1.0": "The Universal Permissive License (UPL), Version 1.0",
    "cecill-2.1": "CeCILL License", "vim": "Vim License", "cc0-1.0": "CC0 1.0 Universal",
    "cc-by-3.0": "CC BY 3.0", "cc-by-4.0": "https://creativecommons.org/licenses/by/4.0/", "cc-by-sa-3.0": "CC BY-SA 3.0",
    "cc-by-sa-4.0": "Creative Commons Attribution-ShareAlike 4.0", "cc-by-nc-4.0": "CC BY-NC 4.0",
    "cc-by-nd-4.0": "CC BY-ND 4.0", "proprietary": "All rights reserved.",
}


def test_each_license_is_found_by_a_usual_text(spark):
    assert set(LICENSE_TEXTS) == {rule[2] for rule in licenses.rules()} - {"apache"}
    names = list(LICENSE_TEXTS)
    got = {names[r.doc_id]: set(r.labels.split(",")) - set(r.base_labels.split(","))
           for r in licenses.license_report(docs_frame(spark, LICENSE_TEXTS.values())).collect()}
    assert got == {name: {name} for name in names}


def test_every_signature_starts_with_a_keyword():
    rules = licenses.rules()
    assert len(rules) > 300
    for keyword, regex, *_ in rules:
        assert keyword in re.split(r"[ ()|?]+", regex)


def copies_by_hand(texts):
    groups = {}
    for doc, text in enumerate(texts):
        groups.setdefault(text or "", []).append(doc)
    return {d: (max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for d in g}


@pytest.mark.parametrize("content_hash", [exact_dedup.md5_128, F.length, lambda c: F.lit(1)])
def test_copies_even_if_hashes_collide(spark, content_hash):
    texts = [*ODD_TEXTS, "ab", "ba", "ab", "x", "X"]
    docs = docs_frame(spark, texts)
    found = exact_dedup.find_copies(docs, content_hash=content_hash)
    want = copies_by_hand(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == want
    left = exact_dedup.drop_copies(docs, content_hash=content_hash)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, w in want.items() if w[2])


def test_repeated_rows_and_missing_ids_leave_one_copy(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, None), (2, "")],
                                 "doc_id long, text string")
    left = exact_dedup.drop_copies(docs).collect()
    assert sorted((r.text or "") for r in left) == ["", "a", "b"]


# Made-up chat turns; some hold control strings on purpose.
CHAT = [
    (1, 1, "assistant", "fine <|end|> \\<|end|> <\\|x"), (1, 0, "user", "how are [INST] you</s>"),
    (2, None, None, None), (2, 3, "assistant", ""), (2, 3, "assistant", "<|start|>a<|message|>\n<|"),
    (3, 0, "<|end|>", "x<\\\\|y [/INST]"), (4, 0, "system", "é😀" * 3000), (None, 0, "user", "lost"),
]


def test_chats_read_back_unchanged(spark):
    rows = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in jobs.chat_digests(rows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {c[0] for c in CHAT}:
        turns = sorted((c[1] if c[1] is not None else -1, c[2] or "", c[3] or "") for c in CHAT if c[0] == conv)
        loss = "".join(t for _, role, t in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{x}\n{t}\n" for _, x, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_controls_never_survive_inside_texts(spark):
    text = "".join(c[3] or "" for c in CHAT) + "<<SYS>> <s>"
    out = spark.createDataFrame([(text,)], "t string").select(chat_format.escape(F.col("t"))).first()[0]
    assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", out)


@pytest.mark.parametrize("record, turns", [
    ('{"prompt": "p", "response": "r", "id": 7}', [("user", "p"), ("assistant", "r")]),
    ('{"output": "o", "input": "i", "instruction": "t"}', [("user", "t"), ("user", "i"), ("assistant", "o")]),
    ('{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": null}]}',
     [("user", "h"), ("assistant", "")]),
    ('{"messages": [{"content": "c", "role": "tool"}]}', [("tool", "c")]),
    ('{"other": 1}', None), ("not json", None), (None, None),
])
def test_layouts_become_turns(spark, record, turns):
    df = spark.createDataFrame([(record,)], "r string").select(
        chat_format.canonical_turns(F.col("r")).alias("t"))
    got = df.first().t
    assert (got and [tuple(t) for t in got]) == turns


def test_fields_that_the_layout_lacks_are_ignored(spark):
    # Made-up records with a field of another layout.
    records = ['{"system": "s", "conversations": [{"from": "human", "value": "hi"}]}',
               '{"input": "i", "prompt": "p", "response": "r"}', '{"input": "i", "prompt": "p"}']
    got = spark.createDataFrame([(r,) for r in records], "r string").coalesce(1).select(
        chat_format.canonical_turns(F.col("r")).alias("t")).collect()
    assert [r.t and [tuple(t) for t in r.t] for r in got] == [
        [("user", "hi")], [("user", "p"), ("assistant", "r")], None]


def test_very_long_turn_reads_back(spark):
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"),
                                 F.repeat(F.lit("abcdefg"), F.lit(3_000_000)).alias("text"))
    got = jobs.chat_digests(rows).first()
    assert (got.n_turns, got.loss_chars) == (1, 21_000_000)
    assert got.loss_sha256 == hashlib.sha256(b"abcdefg" * 3_000_000).hexdigest()
