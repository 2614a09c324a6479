"""Near-duplicate vectors by cross-polytope hashing.

A table of buckets rotates every vector with fast Hadamard transforms between
random sign flips and hashes it to the signed axis it lies closest to. The next
closest axes are probed too, so near pairs parted by a boundary still meet. Every
pair that meets is verified by its exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.groups import Forest, gathered, in_blocks, pairs_in_groups, whole_groups
from cairn.llm.shared_tables import written
from cairn.llm.text_arrays import mix


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row (length a power of two), by butterflies."""
    n, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(n, size // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return rows / np.sqrt(size)


def _closest_axes(unit: np.ndarray, signs: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """Signed axes nearest to each rotated vector, best first, and how far each falls behind the best."""
    for flip in signs:
        unit = hadamard(unit * flip)
    size = np.abs(unit)
    axes = np.argsort(-size, axis=1, kind="stable")[:, :probes]
    height = np.take_along_axis(size, axes, 1)
    return 2 * axes + (np.take_along_axis(unit, axes, 1) < 0), height[:, :1] - height


def bucket_keys(unit: np.ndarray, tables: int, probes: int, seed: int = 5) -> np.ndarray:
    """Bucket keys (vectors by tables by probes); two rotations make one table's key.

    The home bucket joins the nearest axis of both rotations; the others swap in the
    runner-up axes that lose least.
    """
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), width))
    padded[:, :unit.shape[1]] = unit
    draw = np.random.default_rng(seed)
    keys = np.empty((len(unit), tables, probes), np.uint64)
    for table in range(tables):
        one, behind_one = _closest_axes(padded, draw.choice([-1.0, 1.0], (3, width)), probes)
        two, behind_two = _closest_axes(padded, draw.choice([-1.0, 1.0], (3, width)), probes)
        loss = (behind_one[:, :, None] + behind_two[:, None, :]).reshape(len(unit), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        a = np.take_along_axis(one, best // one.shape[1], 1).astype(np.uint64)
        b = np.take_along_axis(two, best % two.shape[1], 1).astype(np.uint64)
        keys[:, table] = mix(mix(a * np.uint64(4 * width) + b) + np.uint64(table))
    return keys


def _usable(vectors: list, width: int) -> np.ndarray:
    """Unit vectors in double precision; all zero where a vector cannot be compared."""
    rows = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        if v is not None and len(v) and None not in v:
            rows[k, :len(v)] = v
    with np.errstate(all="ignore"):
        rows[~np.isfinite(rows).all(axis=1)] = 0
        peak = np.abs(rows).max(axis=1, initial=0)
        rows = np.divide(rows, peak[:, None], out=np.zeros_like(rows), where=peak[:, None] > 0)
        length = np.sqrt((rows * rows).sum(axis=1))
        return np.divide(rows, length[:, None], out=np.zeros_like(rows), where=length[:, None] > 0)


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", tables: int = 10, probes: int = 4, block_rows: int = 2048) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least_cosine``.

    Returns id, n_links (other vectors linked directly), component_id (smallest id
    reachable over links, itself included) and kept (the vector has that id). Equal
    vectors are compared once and counted as often as they occur. Null, empty and
    zero vectors, vectors with null or non-finite components and rows without a
    label link with nothing; vectors of different length never link. An empty table
    gives an empty result. ``tables`` and ``probes`` trade time for recall.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = rows.where("label is not null and vector is not null and size(vector) > 0").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("vector", lambda x: x != 0))
    same = written(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    def hashed(batches):
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            widths = np.array([len(v) for v in lists])
            keys: list = [None] * len(lists)
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                found = bucket_keys(_usable([lists[i] for i in at], width), tables, probes)
                for i, k in zip(at, (mix(found + np.uint64(width)).reshape(len(at), -1)).astype(np.int64)):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    keyed = written(same.select("id", "vector").mapInArrow(hashed, "id long, keys array<long>").join(same, "id").select(
        "id", "copies", "vector", F.transform("keys", lambda k: F.xxhash64(k, "label")).alias("keys")), "buckets")

    def verified(batches):
        for table, cuts in whole_groups(batches):
            ids, block, low, high, key, copies = (table.column(c).to_numpy() for c in
                                                  ("id", "block", "low", "high", "key", "copies"))
            lists = table.column("vector").to_pylist()
            unit = _usable(lists, max(map(len, lists)))
            keys = np.array(table.column("keys").to_pylist())
            forest, links = Forest(len(ids)), np.zeros(len(ids), np.int64)
            for i, j in pairs_in_groups(cuts, block, low, high, 50_000):
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= least_cosine
                i, j = i[near], j[near]
                for start in range(0, len(i), 5_000):
                    a, b = i[start:start + 5_000], j[start:start + 5_000]
                    # A pair that shares several buckets counts only in the one with the smallest key.
                    common = (keys[a][:, :, None] == keys[b][:, None, :]).any(axis=2)
                    first = np.where(common, keys[a], np.iinfo(np.int64).max).min(axis=1) == key[a]
                    a, b = a[first], b[first]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    forest.join(a, b)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[forest.root[linked]]), pa.array(links[linked])], ["a", "b", "n"])

    members = keyed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    found = written(gathered(in_blocks(members, block_rows).join(keyed, "id")).mapInArrow(
        verified, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "first")
    firsts = (same.withColumnRenamed("id", "first").join(counts, "first", "left").join(groups, "first", "left")
              .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "first").alias("component_id")))
    out = rows.join(firsts, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))
