"""Random forests for a 0/1 label, grown from counts of the rows.

Trees only see which bin of a feature a value falls in, so the cells of
``boosting.count_cells`` stand for all rows. Drawing the rows of a tree anew with
replacement means drawing how often each cell counts; every tree then grows in
one task, by the fall in Gini impurity over some features drawn for each node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.names import col
from cairn.operators.boosting import Cells, count_cells

TREES_IN_TASK = 10
ROWS_AT_ONCE = 256
DEEPEST = 6  # the 64 leaves of a tree are the bits of one number when rows are scored
FOREST_SCHEMA = "tree int, node int, feature string, cut double, low int, high int, value double, fall double"


def _impurity(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Gini impurity times the rows."""
    return 2 * positives * np.divide(rows - positives, rows, out=np.zeros_like(rows), where=rows > 0)


def grow_tree(cells: Cells, depth: int, draw: np.random.Generator) -> list[tuple]:
    """Nodes (feature number or -1, cut number, low, high, share of positives, fall in impurity) of one tree."""
    good = draw.poisson(cells.positives).astype(float)
    every = good + draw.poisson(cells.rows - cells.positives)
    rows = np.flatnonzero(every)
    bins, good, every, place = cells.bins[rows], good[rows], every[rows], np.zeros(len(rows), int)
    tried, count = ceil(sqrt(bins.shape[1])), bins.shape[1]
    widest = max(len(c) + 1 for c in cells.cuts)
    nodes, first, level = [], 0, 1
    for step in range(depth + 1):
        total, hits = np.bincount(place, every, level), np.bincount(place, good, level)
        share = np.divide(hits, total, out=np.zeros(level), where=total > 0)
        best, feature, cut = np.zeros(level), np.full(level, -1), np.zeros(level, int)
        # Every node looks only at its own few features, so each row is counted once for each of those.
        chosen = np.sort(draw.random((level, count)).argsort(axis=1)[:, :tried], axis=1)
        for k in range(tried if step < depth and widest > 1 else 0):
            at = place * widest + bins[np.arange(len(bins)), chosen[place, k]]
            low, low_hits = (np.bincount(at, x, level * widest).reshape(level, widest).cumsum(axis=1)[:, :-1]
                             for x in (every, good))
            high, high_hits = total[:, None] - low, hits[:, None] - low_hits
            fall = _impurity(total, hits)[:, None] - _impurity(low, low_hits) - _impurity(high, high_hits)
            fall[(low < 1) | (high < 1)] = 0
            top = fall.argmax(axis=1)
            gain = fall[np.arange(level), top]
            better = gain > best + 1e-9
            best[better], feature[better], cut[better] = gain[better], chosen[better, k], top[better]
        splits = feature >= 0
        child = first + level + 2 * (np.cumsum(splits) - 1)
        nodes += [(int(f), int(c), int(k), int(k) + 1, float(v), float(g)) if f >= 0 else (-1, 0, -1, -1, float(v), 0.0)
                  for f, c, k, v, g in zip(feature, cut, child, share, best)]
        kept = splits[place]
        if not kept.any():
            break
        bins, good, every, place = bins[kept], good[kept], every[kept], place[kept]
        right = bins[np.arange(len(bins)), feature[place]] > cut[place]
        place = child[place] + right - first - level
        first, level = first + level, 2 * int(splits.sum())
    return nodes


def fit_forest(data: DataFrame, features: Sequence[str], label: str, trees: int = 1000, depth: int = DEEPEST,
               seed: int = 42) -> DataFrame:
    """The nodes of a random forest (see ``FOREST_SCHEMA``): a table that can be written, read and scored with.

    All rows count. If they fall into too many cells for a task, bins are made wider.
    """
    if depth > DEEPEST:
        raise ValueError(f"trees have at most {DEEPEST} levels of splits")
    spark = data.sparkSession
    cells = count_cells(data, features, label, F.lit(0), widen=True)
    cells.bins = cells.bins.astype(np.uint8)
    shared = spark.sparkContext.broadcast(cells)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree in batch["id"]:
                known = shared.value
                rows = [(tree, i, known.names[f] if f >= 0 else None, float(known.cuts[f][c]) if f >= 0 else None, low,
                         high, value, fall) for i, (f, c, low, high, value, fall) in
                        enumerate(grow_tree(known, depth, np.random.default_rng([seed, tree])))]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOREST_SCHEMA.split(", ")])

    return spark.range(0, trees, 1, ceil(trees / TREES_IN_TASK)).mapInPandas(run, FOREST_SCHEMA)


def importances(model: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Share of each feature in the fall of impurity, first within each tree and then over all trees."""
    falls = model.where("feature is not null").groupBy("tree", "feature").agg(F.sum("fall").alias("fall"))
    totals = falls.groupBy("tree").agg(F.sum("fall").alias("total"))
    shares = falls.join(totals, "tree").groupBy("feature").agg(F.sum(F.col("fall") / F.col("total")).alias("share"))
    found = {r["feature"]: r["share"] for r in shares.collect()}
    whole = sum(found.values())
    return {f: found.get(f, 0.0) / whole if whole else 0.0 for f in features}


def _leaf_masks(nodes: pd.DataFrame) -> tuple[list[str], list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Features, their cuts, and for every bin and tree the leaves it can still reach; values of the leaves, in order."""
    names = sorted(set(nodes["feature"].dropna()))
    cuts = [np.unique(nodes["cut"][nodes["feature"] == n]) for n in names]
    trees = [t for _, t in nodes.groupby("tree")]
    reach = [np.full((len(c) + 1, len(trees)), ~np.uint64(0)) for c in cuts]
    values = np.zeros((len(trees), 1 << DEEPEST))
    for t, tree in enumerate(trees):
        table = list(tree[["feature", "cut", "low", "high", "value"]].itertuples(index=False, name=None))

        def walk(node: int, leaves: int) -> int:
            """Number the leaves below a node from left to right; high values rule out those on its low side."""
            feature, cut, low, high, value = table[node]
            if low < 0:
                values[t, leaves] = value
                return leaves + 1
            middle = walk(low, leaves)
            f = names.index(feature)
            ruled_out = np.uint64((1 << middle) - (1 << leaves))
            reach[f][np.searchsorted(cuts[f], cut) + 1:, t] &= ~ruled_out
            return walk(high, middle)
        walk(0, 0)
    return names, cuts, reach, values.ravel()


def forest_score(model: DataFrame) -> Column:
    """Mean share of positives in the leaves that a row reaches, from the feature columns; a null counts as smallest."""
    names, cuts, reach, values = _leaf_masks(model.orderBy("tree", "node").toPandas())
    if not names:
        return F.lit(float(values[::1 << DEEPEST].mean()))
    shared = model.sparkSession.sparkContext.broadcast((cuts, reach, values))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        cuts, reach, values = shared.value
        bins = [np.where(np.isnan(x), 0, np.searchsorted(c, x)) for c, x in
                zip(cuts, (column.to_numpy(float) for column in columns))]
        starts = np.arange(reach[0].shape[1]) << DEEPEST
        out = np.zeros(len(columns[0]))
        for begin in range(0, len(out), ROWS_AT_ONCE):
            rows = slice(begin, begin + ROWS_AT_ONCE)
            left = reach[0][bins[0][rows]]
            for table, at in zip(reach[1:], bins[1:]):
                left &= table[at[rows]]
            leaf = np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1))  # place of the lowest bit
            out[rows] = values[starts + leaf].mean(axis=1)
        return pd.Series(out)

    return score(*[col(n).cast("double") for n in names])
