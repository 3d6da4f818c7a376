"""Token ids against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import regex
import tiktoken
import tokenizers

from tunegrid.llm import bpe, jobs, pieces, token_store
from tunegrid.llm.pieces import PieceMemo

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "a", "don't  stop'll\n\n  x ", "é漢字😀 1２3", "<|endoftext|> </s>", "a" * 5000, "ab" * 3000 + "\n" * 40,
         "don't  stop'll\n\n  x "]


def ranks_file():
    return jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices("ab'  \n\t éß漢1２😀!?.srtvemldTHhe", k=rng.randint(0, 40))) for _ in range(n)]


def test_bpe_equals_tiktoken():
    ranks = bpe.read_ranks(ranks_file())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in TEXTS] + random_texts(5000)
    rng = random.Random(7)
    every = [chr(c) for c in (*range(0x20, 0xD800), *range(0xE000, 0x32400))]
    texts += ["".join(rng.choices(every, k=4)) for _ in range(30_000)]
    memo = PieceMemo(bpe.BytePairEncoder(ranks).encode_pieces, bpe.library_classes())
    memo.ENTRIES = 20_000  # starts anew now and then
    found = [ids for at in range(0, len(texts), 999) for ids in memo.ids_of(texts[at:at + 999])]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_round_trip_job(spark, tmp_path):
    os.makedirs(tmp_path / "t")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(
        str(tmp_path / "t/documents.parquet"))
    got = jobs.token_round_trip(spark, str(tmp_path / "t")).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(ranks_file()), special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode()))


@pytest.mark.parametrize("ids", [
    [], [0], [2**32 - 1, 0, 5], list(range(700)), [7] * 300, [1, 2, 3] * 200 + [60_000] * 20,
    np.random.default_rng(1).integers(0, 50_000, 5000).tolist()])
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    row = {"n_ids": len(ids), **token_store.pack_ids(ids)}
    assert token_store.unpack_ids(row).tolist() == ids.tolist()
    if len(ids) > 600:
        assert token_store.unpack_ids(row, 1, 2).tolist() == ids[256:512].tolist()


@pytest.mark.parametrize("chunk_ids", [3, 1 << 18])
def test_token_files_read_back(spark, tmp_path, monkeypatch, chunk_ids):
    monkeypatch.setattr(token_store, "CHUNK_IDS", chunk_ids)
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    texts = TEXTS + random_texts(300)
    docs = spark.createDataFrame([(i * 7 % 401, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string").repartition(5)
    token_store.write_token_files(docs, path, str(tmp_path / "ids"), end_id=2)
    got = {r.doc_id: r for r in token_store.read_token_files(spark, str(tmp_path / "ids")).collect()}
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for doc, text in sorted((i * 7 % 401, t or "") for i, t in enumerate(texts)):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (got[doc].start, zlib.crc32(got[doc].ids)) == (start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_no_documents_no_tokens(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_files(docs, jobs.tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "ids"), 2)
    assert token_store.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(docs, ranks_file()), ranks_file()).count() == 0


def test_character_classes_are_found_in_little_memory():
    tracemalloc.start()
    classes = pieces.character_classes(lambda pattern, text: "".join(regex.findall(pattern + "+", text)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [classes[ord(c)] for c in "é7 \n-"] == [pieces.LETTER, pieces.NUMBER, pieces.BLANK, pieces.SPACE, pieces.OTHER]
    assert peak < 4e6
