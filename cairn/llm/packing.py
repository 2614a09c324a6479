"""Packing documents into fixed-length token sequences by best fit over a length histogram.

The plan needs only how many pieces have each length, never the pieces: best-fit
decreasing places whole runs of equal lengths at once. Documents then find their
place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared_tables import written
from cairn.llm.tokenizing import TextEncoder
from cairn.llm.worker_memory import tidy

RANKED_AT_ONCE = 50_000


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing plan for ``counts[length]`` pieces of each length.

    Returns rows (length, first rank, pieces, first sequence, offset): piece number
    first rank + k of that length goes to sequence first sequence + k at the offset.
    The rows depend on the lengths that occur, not on how many pieces there are.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    free: list[int] = []
    rows, sequences = [], 0

    def put(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in room:
                room[space] = []
                insort(free, space)
            room[space].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(free, length)
            space = free[at] if at < len(free) else capacity
            each = space // length
            if at < len(free):
                first, n = room[space].pop()
                if not room[space]:
                    del room[space], free[at]
            else:
                first, n = sequences, max(1, left // each)
                sequences += n
            used = min(n, left // each)
            if not used:  # fewer pieces than one sequence takes
                used, each = 1, left
            for k in range(each):
                rows.append((length, rank, used, first, capacity - space + k * length))
                rank += used
            left -= used * each
            put(space - each * length, first, used)
            put(space, first + used, n - used)
    return np.array(rows, np.int64).reshape(-1, 5)


def _pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    def encoded(batches):
        encoder = TextEncoder(tokenizer_path)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), encoder(part.column("text").to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut if with_ids else None))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], part.schema.field("id").type), pa.array(columns[1], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[2:5]), pa.array(columns[5], pa.binary())],
                    ["id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        tidy(encoded), f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in parts that stay small however common a length is."""
    parts = -(-total // RANKED_AT_ONCE) or 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)).cast("int"))
    counts = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("id", "piece")
    return (dealt.withColumn("rank", F.row_number().over(inside) - 1).join(before, ["length", "part"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: id, piece, start (tokens of the document before it),
    length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset,
    and with ``with_ids`` the ids themselves. Only documents longer than a sequence
    are cut. Null and empty texts are one end token. Repeated rows are packed
    separately; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = _pieces(texts, tokenizer_path, capacity, end_id, with_ids)
    pieces = written(pieces if with_ids else pieces.drop("ids"), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = documents.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        at = np.searchsorted((rows[:, 0] << 40) + rows[:, 1], (length.to_numpy() << 40) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": rows[at, 3] + rank.to_numpy() - rows[at, 1], "offset": rows[at, 4]})

    placed = _ranked(pieces, sum(counts.values())).withColumn("slot", slot("length", "rank"))
    return placed.select(F.col("id").alias(id_col), *[c for c in pieces.columns if c != "id"], "slot.*")
