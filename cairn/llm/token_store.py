"""Token ids of a corpus in compressed files, in document order.

A file row is a segment: whole documents in ascending order, their ids cut into blocks
of 2,048 that are range-coded independently. A segment is one self-describing string of
bytes, written and read through Spark, so it can lie in any store Spark reaches:

    magic "CTS2" | documents, blocks, ids, different ids, bytes of their table (64-bit)
    | ids of each document (64-bit) | bytes of each block (32-bit) | CRC-32 of each block's
    ids (32-bit) | deflated table: the different ids, then their shares (32-bit) | coded blocks

All numbers are little-endian and unsigned; a block's checksum covers its ids as
32-bit numbers. Ids must be below 2^20, and a segment holds at most 2^18 different ones.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.range_coder import decode_blocks, encode_blocks, overall_shares
from cairn.llm.tokenizing import TextEncoder
from cairn.llm.worker_memory import tidy
from cairn.operators.ordering import running_totals

MAGIC = b"CTS2"
IDS = 1 << 20
BLOCK = 2048
SEGMENT_IDS = 2048 * BLOCK


def pack_segment(documents: list[bytes]) -> bytes:
    """One segment from the 32-bit ids of whole documents."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    if len(ids) and ids.max() >= IDS:
        raise ValueError(f"token ids must be below {IDS}")
    blocks = -(-len(ids) // BLOCK)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    shares = overall_shares(counts[known]) if blocks else known
    symbols = np.zeros(blocks * BLOCK, np.int32)
    symbols[:len(ids)] = (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids]
    table = zlib.compress(np.concatenate([known, shares]).astype("<u4").tobytes())
    sums = [zlib.crc32(ids[k:k + BLOCK].tobytes()) for k in range(0, len(ids), BLOCK)]
    coded = encode_blocks(symbols.reshape(blocks, BLOCK), shares) if blocks else []
    return b"".join([MAGIC, np.array([len(documents), blocks, len(ids), len(known), len(table)], "<u8").tobytes(),
                     np.array([len(d) // 4 for d in documents], "<u8").tobytes(),
                     np.array([len(c) for c in coded], "<u4").tobytes(), np.array(sums, "<u4").tobytes(), table, *coded])


def unpack_segment(data: bytes) -> list[bytes]:
    """The ids of every document of a segment; raises ValueError where a checksum fails."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    documents, blocks, total, different, table = np.frombuffer(data, "<u8", 5, 4).tolist()
    lengths = np.frombuffer(data, "<u8", documents, 44)
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, 44 + 8 * documents).reshape(2, blocks)
    start = 44 + 8 * documents + 8 * blocks
    known, shares = np.frombuffer(zlib.decompress(data[start:start + table]), "<u4").reshape(2, different)
    ends = np.cumsum(sizes.astype(np.int64)) + start + table
    coded = [data[end - size:end] for end, size in zip(ends.tolist(), sizes.tolist())]
    ids = known[decode_blocks(coded, BLOCK, shares)].tobytes()[:4 * total] if blocks else b""
    for k, wanted in enumerate(sums.tolist()):
        if zlib.crc32(ids[4 * BLOCK * k:4 * BLOCK * (k + 1)]) != wanted:
            raise ValueError(f"block {k} does not match its checksum")
    cuts = [0, *(4 * np.cumsum(lengths)).astype(np.int64).tolist()]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write all ids by ascending document id.

    Null and empty texts are one end id. Documents without an id come first, and repeated
    rows are written as often as they occur. An empty table writes an empty store.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def segments(batches):
        encoder, end = TextEncoder(tokenizer_path), np.uint32(end_id).tobytes()
        ids, coded, size = [], [], 0
        # Partitions hold ascending ranges of ids, so these numbers put all segments in order.
        numbers = count(TaskContext.get().partitionId() << 32)

        def finished():
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([size // 4]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([pack_segment(coded)], pa.binary())], ["number", "n_ids", "ids", "segment"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc, found in zip(part.column("id").to_pylist(), encoder(part.column("text").to_pylist())):
                    ids.append(doc)
                    coded.append(found + end)
                    size += len(found) + 4
                    if size >= 4 * SEGMENT_IDS:
                        yield finished()
                        ids, coded, size = [], [], 0
        if ids:
            yield finished()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(tidy(segments), "number long, n_ids long, ids array<long>, segment binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a store: id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids.

    Every block's checksum is verified. ``with_ids`` off leaves the ids themselves out.
    """
    stored = spark.read.parquet(path)
    before = running_totals(stored.select("number", "n_ids"), "number", ["n_ids"])
    placed = stored.join(before.select("number", (F.col("cum_n_ids") - F.col("n_ids")).alias("before")), "number")

    def documents(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                ids = unpack_segment(batch.column("segment")[k].as_py())
                lengths = np.array([len(i) // 4 for i in ids], np.int64)
                starts = batch.column("before")[k].as_py() + np.cumsum(lengths) - lengths
                columns = [batch.column("ids")[k].values, pa.array(starts), pa.array(lengths),
                           pa.array([zlib.crc32(i) for i in ids], pa.int64())]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    kinds = "id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.select("before", "ids", "segment").mapInArrow(tidy(documents), kinds)
