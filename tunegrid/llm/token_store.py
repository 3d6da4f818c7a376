"""Token ids in files: patched frame-of-reference blocks, in document order.

Documents are sorted by id and cut into shards, one per task, and a shard into
chunks of whole documents. A chunk's ids are stored in blocks of 256: each keeps
its smallest id and the differences from it, packed at the width that 90 % of
them need. The high bits of the rest stand in an exception list. An index gives
the byte where each block starts, so a block can be read alone.

Each chunk is a row of a Parquet file, which any store that Spark writes to can
hold. It also tells how many ids its shard has before it; where a document starts
among all ids follows when reading, from the sizes of the shards before its own.

Defined cases: a NULL text is empty and has only the end id; NULL ids come
first; rows with equal ids are in the order of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.llm.pieces import PieceMemo, encode_batches

BLOCK, SHARE = 256, 0.9
#: A chunk ends with the document that fills it.
CHUNK_IDS = 1 << 18
CHUNK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("minima", pa.binary()),
    ("widths", pa.binary()), ("block_starts", pa.binary()), ("packed", pa.binary()),
    ("exception_at", pa.binary()), ("exception_high", pa.binary())])
CHUNK_DDL = ("shard int, ids_before bigint, doc_ids array<bigint>, doc_sizes array<bigint>, n_ids bigint, "
             "minima binary, widths binary, block_starts binary, packed binary, "
             "exception_at binary, exception_high binary")


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each unsigned number needs."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of unsigned 32-bit ids; the last one is filled up with its last id."""
    if not len(ids):
        return dict.fromkeys(CHUNK_SCHEMA.names[5:], b"")
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    rest = blocks - minima[:, None]
    widths = _bits(np.partition(rest, int(SHARE * BLOCK), axis=1)[:, int(SHARE * BLOCK)])
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(sizes.sum(), np.uint8)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[same].astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        data = np.packbits(bits[:, :width], bitorder="little").reshape(len(same), -1)
        packed[starts[same][:, None] + np.arange(data.shape[1])] = data
    high = rest >> widths[:, None]
    at = np.flatnonzero(high)
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
            "block_starts": starts.astype("<i8").tobytes(), "packed": packed.tobytes(),
            "exception_at": at.astype("<u4").tobytes(), "exception_high": high.ravel()[at].astype("<u4").tobytes()}


def unpack_ids(row: dict, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a chunk, or of a range of its blocks (the last block with its filling)."""
    part = slice(first_block, last_block)
    widths = np.frombuffer(row["widths"], np.uint8)[part]
    starts = np.frombuffer(row["block_starts"], "<i8")[part]
    packed = np.frombuffer(row["packed"], np.uint8)
    blocks = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        data = packed[starts[same][:, None] + np.arange(int(width) * (BLOCK // 8))]
        bits = np.zeros((len(same) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(data, bitorder="little").reshape(-1, width)
        blocks[same] = np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK)
    at = np.frombuffer(row["exception_at"], "<u4").astype(np.int64) - first_block * BLOCK
    here = (at >= 0) & (at < blocks.size)
    at, high = at[here], np.frombuffer(row["exception_high"], "<u4")[here]
    blocks.ravel()[at] |= high << widths[at // BLOCK]
    blocks += np.frombuffer(row["minima"], "<u4")[part][:, None]
    return blocks.ravel() if last_block is not None else blocks.ravel()[:row["n_ids"] - first_block * BLOCK]


@lru_cache(maxsize=1)
def _shared_memo(tokenizer_json: str) -> PieceMemo:
    """One per Python worker: later tasks find the pieces of earlier ones."""
    memo = PieceMemo(_piece_encoder(tokenizer_json))
    memo.ENTRIES = 1_000_000  # little else takes memory here
    return memo


def _piece_encoder(tokenizer_json: str):
    """Ids of pieces by the tokenizer, words joined by line ends, which saves most of its time."""
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    ids = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    (line_end,), = ids(["\n"])

    def encode(pieces: list[str]) -> list:
        words = [i for i, piece in enumerate(pieces) if piece.removeprefix(" ").isalpha()]
        out: list = [None] * len(pieces)
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            found = np.array(ids(["\n".join(pieces[i] for i in some)])[0], np.uint32)
            for i, piece_ids in zip(some, np.split(found, np.flatnonzero(found == line_end))):
                out[i] = piece_ids[1:] if i != some[0] else piece_ids
        others = [i for i, found in enumerate(out) if found is None]
        for i, piece_ids in zip(others, ids([pieces[i] for i in others])):
            out[i] = piece_ids
        return out

    return encode


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write all ids in document order to ``path``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, shard = _shared_memo(tokenizer_json), TaskContext.get().partitionId()
        doc_ids, found, size, before = [], [], 0, 0

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "ids_before": before, "doc_ids": doc_ids, "n_ids": len(ids),
                "doc_sizes": [len(x) // 4 for x in found], **pack_ids(ids)}], CHUNK_SCHEMA)

        for batch in batches:
            for at, ids in encode_batches(batch.column(1), memo):
                for doc_id, data in zip(batch.column(0).slice(at, len(ids)).to_pylist(), ids):
                    doc_ids.append(doc_id)
                    found.append(data + end)
                    size += len(found[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield row()
                        doc_ids, found, size, before = [], [], 0, before + size
        if found:
            yield row()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        pack, CHUNK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNK_DDL).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["doc_sizes"])
                ids = unpack_ids(row).astype("<u4")
                first = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(first + row["shard_start"] + row["ids_before"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    # One row per task that wrote: a broadcast bounded by the number of partitions.
    return chunks.join(F.broadcast(shards), "shard").mapInArrow(
        unpack, "doc_id bigint, start bigint, ids binary")
