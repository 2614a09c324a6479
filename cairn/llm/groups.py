"""Work on all pairs inside groups of rows, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORK_ROWS = 20_000


def in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Deal the members (``key``, ``id``) of every group with two or more into pairs of blocks.

    Groups of up to ``block_rows`` stay whole (block pair 0, 0). A larger one is
    dealt by a hash of the id into several blocks, and each pair of blocks becomes
    a group of its own (``key``, ``low``, ``high``; ``block`` says where a row
    belongs), so that no task ever holds more than two blocks, and every pair of
    members still meets exactly once.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    dealt = members.join(sizes, "key").withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (dealt.withColumn("other", other)
            .select("key", "id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block"))


def gathered(blocks: DataFrame) -> DataFrame:
    """Rows of one block pair next to each other in one partition."""
    return blocks.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch], work_bytes: int = 1 << 24) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables holding whole groups of a gathered frame, with the row where each group starts (and the row count)."""
    waiting, rows, size = [], 0, 0

    def starts(table):
        changed = np.zeros(len(table), bool)
        changed[:1] = True
        for name in ("key", "low", "high"):
            values = table.column(name).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(changed), len(table))

    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= WORK_ROWS or size >= work_bytes:
            table = pa.Table.from_batches(waiting)
            cuts = starts(table)
            if len(cuts) > 2:
                yield table.slice(0, cuts[-2]), cuts[:-1]
                rest = table.slice(cuts[-2]).combine_chunks()
                waiting, rows, size = rest.to_batches(), 0, 0
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, starts(table)


def pairs_in_groups(cuts: np.ndarray, block: np.ndarray, low: np.ndarray, high: np.ndarray,
                    at_once: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row index pairs of every group, a bounded number at a time; across two blocks only pairs between them."""
    ends = np.repeat(cuts[1:], np.diff(cuts))
    left = np.arange(len(ends))
    held_i, held_j, held = [], [], 0
    step = 1
    while True:
        left = left[left + step < ends[left]]
        if not len(left):
            break
        right = left + step
        wanted = (low[left] == high[left]) | (block[left] != block[right])
        held_i.append(left[wanted])
        held_j.append(right[wanted])
        held += int(wanted.sum())
        if held >= at_once:
            yield np.concatenate(held_i), np.concatenate(held_j)
            held_i, held_j, held = [], [], 0
        step += 1
    if held:
        yield np.concatenate(held_i), np.concatenate(held_j)


class Forest:
    """Joins rows by links and remembers for each its smallest connected row, a whole batch of links at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        root = self.root
        while True:
            a, b = root[i], root[j]
            open_ = a != b
            if not open_.any():
                return
            i, j = i[open_], j[open_]
            np.minimum.at(root, np.maximum(a[open_], b[open_]), np.minimum(a[open_], b[open_]))
            while True:
                up = root[root]
                if np.array_equal(up, root):
                    break
                root[:] = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]
