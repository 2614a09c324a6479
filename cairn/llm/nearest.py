"""Exact search for the vectors with the largest inner products, over a pivot-distance index.

Every vector is filed under its nearest pivot, by its distance to it; the sorted list
is cut into rings of neighbouring distances. A query knows its distance to each
pivot, so the triangle inequality bounds its distance to a whole ring, and with it the
products the ring can hold. Queries visit rings from the best bound down, a few more
in each pass, and stop when no bound reaches their k-th best product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.draws import hash_key
from cairn.llm.shared_tables import written

PIVOT_SAMPLE, PIVOTS = 8192, 64
RING_ROWS, MOST_RINGS = 4096, 4096
QUERIES_AT_ONCE = 4096


def whole_components(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component x, taken as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    square = (rows * rows).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of groups of close vectors (k-means, started from evenly spaced sample rows)."""
    pivots = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].astype(float)
    for _ in range(rounds):
        nearest = _distances(sample, pivots).argmin(1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(pivots))[:, None]
        pivots = np.where(sizes > 0, sums / np.maximum(sizes, 1), pivots)
    return pivots


def _filed(pivots):
    """Adds the nearest pivot, the distance to it and the squared length."""
    def file(batches):
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            away = _distances(rows, pivots.value)
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest), pa.array(away[np.arange(len(rows)), nearest]),
                 pa.array((rows.astype(float) ** 2).sum(1))], [*batch.schema.names, "pivot", "distance", "square"])
    return file


def _visits(index, first: int, last: int):
    """The rings that stand at places first..last - 1 of each query's order and may hold a product it needs."""
    def visit(batches):
        pivots, rings = index.value
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            away = _distances(rows, pivots)[:, rings["pivot"]]
            gap = np.maximum(np.maximum(rings["nearest"] - away, away - rings["farthest"]), 0)
            bound = ((rows.astype(float) ** 2).sum(1)[:, None] + rings["square"] - gap ** 2) / 2
            bound += 1 + 1e-9 * np.abs(bound)  # rounding must not hide a ring
            order = np.argsort(-bound, axis=1, kind="stable")[:, first:last]
            least = batch.column("least").to_numpy(zero_copy_only=False)
            query, place = np.nonzero(np.take_along_axis(bound, order, 1) >= least[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rings["ring"][order[query, place]]), *(batch.column(c).take(pa.array(query)) for c in
                                                                 ("query_id", "least", "vector"))],
                ["ring", "query_id", "least", "vector"])
    return visit


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, exact: doubles hold them below 2**53, Python's integers beyond."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = float if largest < 2 ** 53 else object
    return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _best(k: int):
    """The k best vectors for each query of a ring; the queries of a ring stand before its vectors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, queries, least, now = [], None, None, None
        for batch in batches:
            part = np.stack([batch.column(c).to_numpy() for c in ("ring", "part", "side")], axis=1)
            cuts = np.flatnonzero(np.append((np.diff(part, axis=0, prepend=-1) != 0).any(1), True))
            for start, end in zip(cuts[:-1], cuts[1:]):
                rows, group = batch.slice(start, end - start), tuple(part[start, :2])
                if group != now:
                    held, queries, now = [], None, group
                if part[start, 2] == 0:
                    held.append(rows)
                    continue
                if queries is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    asked = table.column("id").combine_chunks()
                    queries = _matrix(table.column("vector").combine_chunks())
                    least = table.column("least").to_numpy().copy()
                products = _products(queries, _matrix(rows.column("vector")))
                if len(rows) > k:
                    least = np.maximum(least, -np.partition(-products, k - 1, axis=1)[:, k - 1])
                query, row = np.nonzero(products >= least[:, None])
                score = products[query, row]
                order = np.lexsort((rows.column("id").to_numpy()[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays(
                    [asked.take(pa.array(query[best])), rows.column("ids").take(pa.array(row[best])),
                     pa.array(score[best])], ["query_id", "ids", "score"])
    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                     vector_col: str = "embedding", ring_rows: int = RING_ROWS) -> DataFrame:
    """For each query among the vectors, the k others with the largest inner product.

    Components count as floor(scale * x), so products are integers and exact; they
    must fit in 64 bits. Ties go to the smaller id. Returns query_id, rank (from 1),
    the id and score. Null vectors, vectors with null or non-finite components and
    rows without an id take no part. Shorter vectors count as filled up with zeros. Of
    rows that share an id one counts, that with the smallest vector. An empty table gives no rows.
    Pivots come from a sample of at most about ``PIVOT_SAMPLE`` vectors; all vectors are
    indexed, and every result is exact whatever the pivots are.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(~F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), whole_components(vector_col, scale).alias("vector"),
                         is_query.alias("asks"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = written(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))), "whole")
    # Of equal vectors, no query can need more than the first k + 1.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = written(rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1)
                       .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct")
    n = distinct.count()
    sample = distinct.orderBy(hash_key(3, "vector")).limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample.column("vector").combine_chunks()), PIVOTS) if n else np.zeros((1, width))
    shared = spark.sparkContext.broadcast(pivots)
    filed = distinct.select(F.col("ids")[0].alias("id"), "ids", "vector").mapInArrow(
        _filed(shared), "id long, ids array<long>, vector array<long>, pivot long, distance double, square double")
    rings = min(max(n // ring_rows, 1), MOST_RINGS)
    ring = F.spark_partition_id().cast("long") * PIVOTS + F.col("pivot")
    index = written(filed.repartitionByRange(rings, "pivot", "distance", "id").withColumn("ring", ring), "rings")
    edges = index.groupBy("ring", "pivot").agg(F.min("distance").alias("nearest"), F.max("distance").alias("farthest"),
                                               F.max("square").alias("square")).toArrow()
    edges = {c: edges.column(c).to_numpy() for c in edges.column_names}
    known = spark.sparkContext.broadcast((pivots, edges))

    asking = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = spark.createDataFrame([], "query_id long, id long, score long, rank int")
    seen, step = 0, 1
    while seen < len(edges["ring"]):
        kth = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
        open_ = asking.join(kth, "query_id", "left").fillna(float("-inf"), ["least"])
        visits = written(open_.mapInArrow(_visits(known, seen, seen + step),
                                          "ring long, query_id long, least double, vector array<long>"), "visits")
        sizes = visits.groupBy("ring").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).alias("parts"))
        none = F.lit(None)
        queries = visits.join(F.broadcast(sizes), "ring").select(
            "ring", F.pmod(F.xxhash64("query_id"), "parts").alias("part"), F.lit(0).alias("side"),
            F.col("query_id").alias("id"), none.cast("array<long>").alias("ids"), "vector", "least")
        listed = index.join(F.broadcast(sizes), "ring").select(
            "ring", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            F.lit(1).alias("side"), "id", "ids", "vector", none.cast("double").alias("least"))
        found = (queries.union(listed).repartition("ring", "part").sortWithinPartitions("ring", "part", "side", "id")
                 .mapInArrow(_best(k + 1), "query_id long, ids array<long>, score long")
                 .select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id"))
        best = written(found.union(best.drop("rank")).withColumn("rank", place).where(F.col("rank") <= k), "best")
        seen, step = seen + step, 4 * step
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
