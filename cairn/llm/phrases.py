"""Collocations: phrases whose words occur together more often than apart.

Words get ids by falling frequency, so the pairs of common words fall into a few
square tiles of the id plane. A full tile is counted by direct address, one cell
per pair; the pairs of thin tiles are sorted. Frequent pairs are ranked again and
become the words of the next pass, which counts phrases one word longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared_tables import written
from cairn.llm.text_arrays import (LOWER_ASCII, byte_table, chunks, mix, prefix_sums, span_hashes, text_bytes,
                                   word_spans)
from cairn.llm.worker_memory import tidy

CHUNK_BYTES = 2 << 20
PIECE_ENDS = byte_table((10, 13), *[(ord(c),) * 2 for c in "!,.:;?"])
WORD_BYTES = ~(PIECE_ENDS | byte_table((9, 9), (32, 32)))
RANKED = 1 << 20
TILE, TILES = 1 << 10, 1 << 5
# Ids below RANK_LIMIT are ranks; ids from UNRANKED up hold the phrase's own key.
RANK_LIMIT, UNRANKED = 1 << 31, 1 << 62
NO_LANGUAGE = "und"


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(UNRANKED - 1)).astype(np.int64)


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase that two overlapping or adjacent phrases form."""
    return _key(mix(mix(left.astype(np.uint64)) + right.astype(np.uint64)))


class Ranking:
    """Ids of the frequent phrases of one length.

    The first ``RANKED`` by frequency have their rank as id. If there are more, any
    other phrase goes by its key, frequent or not; if not, others have no id (-1).
    """

    def __init__(self, keys: np.ndarray, complete: bool):
        self.by_rank, self.complete = keys, complete
        self.order = np.argsort(keys).astype(np.int32)
        self.sorted = keys[self.order]

    def ids(self, keys: np.ndarray) -> np.ndarray:
        other = np.full(len(keys), -1) if self.complete else keys | UNRANKED
        if not len(self.sorted):
            return other
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], other)

    def keys(self, ids: np.ndarray) -> np.ndarray:
        out = ids & (UNRANKED - 1)
        ranked = ids < RANK_LIMIT
        out[ranked] = self.by_rank[ids[ranked]]
        return out


def pair_counts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (a, b) of ids and how often each occurs."""
    found = []
    ranked = (a | b) < RANK_LIMIT
    if not ranked.all():
        pairs, n = np.unique(np.stack([a[~ranked], b[~ranked]], axis=1), axis=0, return_counts=True)
        found.append((pairs[:, 0], pairs[:, 1], n))
        a, b = a[ranked], b[ranked]
    tile = np.where((a | b) < TILE * TILES, (a // TILE) * TILES + b // TILE, TILES * TILES).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    ends = np.cumsum(np.bincount(tile, minlength=TILES * TILES + 1))
    sparse = np.ones(len(a), bool)
    for t in np.flatnonzero(np.diff(ends[:-1], prepend=0) >= TILE * TILE // 16):
        rows = slice(ends[t - 1] if t else 0, ends[t])
        sparse[rows] = False
        at = order[rows]
        counts = np.bincount((a[at] % TILE) * TILE + b[at] % TILE)
        cells = np.flatnonzero(counts)
        found.append((t // TILES * TILE + cells // TILE, t % TILES * TILE + cells % TILE, counts[cells]))
    rest = order[sparse]
    packed = np.sort(a[rest] << 31 | b[rest])
    first = np.flatnonzero(np.diff(packed, prepend=-1))
    found.append((packed[first] >> 31, packed[first] & (RANK_LIMIT - 1), np.diff(first, append=len(packed))))
    return tuple(np.concatenate(column) for column in zip(*found))


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per chunk of texts: languages, each word's language, key and place, and whether the next word follows it."""
    for rows, flat, offsets in chunks(batches, size=CHUNK_BYTES):
        flat = LOWER_ASCII[flat]
        starts, ends = word_spans(flat, offsets, WORD_BYTES)
        languages = rows.column("lang").dictionary_encode()
        names, cuts = text_bytes(languages.dictionary)
        # Mixed once more than words are: else "es" in English and "en" in Spanish would share a key.
        salts = mix(span_hashes(prefix_sums(names), cuts[:-1], cuts[1:]))
        document = np.repeat(np.arange(rows.num_rows), np.diff(np.searchsorted(starts, offsets)))
        language = languages.indices.to_numpy()[document]
        keys = _key(mix(span_hashes(prefix_sums(flat), starts, ends) + salts[language]))
        piece = np.cumsum(PIECE_ENDS[flat])[starts]
        follows = (piece[1:] == piece[:-1]) & (document[1:] == document[:-1])
        yield languages.dictionary, language, keys, flat, starts, ends, follows


def _count_words(batches):
    for names, language, keys, flat, starts, ends, _ in _chunk_words(batches):
        keys, first, n = np.unique(keys, return_index=True, return_counts=True)
        text = flat.tobytes()
        words = pa.array([text[i:j] for i, j in zip(starts[first], ends[first])], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(keys), names.take(pa.array(language[first])), words, pa.array(n)],
                                         ["key", "lang", "word", "n"])


def _count_pairs(rankings):
    """Counter of the pairs of neighbouring phrases as long as the last ranking's."""
    def count(batches):
        for _, _, keys, _, _, _, follows in _chunk_words(batches):
            for ranking in rankings.value:
                ids = ranking.ids(keys)
                at = np.flatnonzero(follows & (ids[:-1] >= 0) & (ids[1:] >= 0))
                if ranking is not rankings.value[-1]:
                    # The phrase one word longer at each place, or -1; two that overlap always follow each other.
                    keys, follows = np.full(max(len(ids) - 1, 0), -1), True
                    keys[at] = pair_key(ranking.keys(ids[at]), ranking.keys(ids[at + 1]))
            a, b, n = pair_counts(ids[at], ids[at + 1])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])
    return count


def _named(rankings):
    def name(batches):
        for batch in batches:
            left, right = (rankings.value[-1].keys(batch.column(c).to_numpy()) for c in "ab")
            yield pa.RecordBatch.from_arrays([pa.array(pair_key(left, right)), pa.array(left), pa.array(right),
                                              batch.column("n")], ["key", "left", "right", "n"])
    return name


def _ranking(phrases: DataFrame, ranked: int) -> Ranking:
    top = phrases.select("key", "n").orderBy(F.desc("n"), "key").limit(ranked + 1).toArrow().column("key").to_numpy()
    return Ranking(top[:ranked], len(top) <= ranked)


def collocations(documents: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 4,
                 least: int = 30, covered: int = 80, top: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each group of texts.

    Texts are lower-cased (A-Z only) and cut at sentence marks and line ends; no
    phrase crosses a cut. A phrase needs ``least`` occurrences (a). Of the ways to
    cut it in two, the one with the lowest score counts: 2,000,000 a / (l + r),
    rounded down, where l and r are the occurrences of both parts. Phrases are left
    out if a longer one around them has at least ``covered`` percent of their
    occurrences. Returns the group, rank, phrase, a, l, r, n (all words of the group)
    and score; ties in score go to the larger a, then to the first phrase.

    Null and empty texts have no words. A null group counts as 'und'. Repeated rows
    count as often as they occur, an empty table gives no rows, and other columns are
    not read. Words and phrases are told apart by 62-bit hashes. ``ranked`` bounds the
    ids sent to every task; further phrases are counted by key, with equal results.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(group_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                             F.col(text_col).alias("text"))
    words = written(texts.mapInArrow(tidy(_count_words), "key long, lang string, word string, n long")
                    .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    none = F.array().cast("array<long>")
    phrases = words.where(F.col("n") >= least).select("key", "lang", F.col("word").alias("phrase"), "word", "n",
                                                      none.alias("heads"), none.alias("tails"))
    rankings, levels = [], []
    for length in range(2, longest + 1):
        rankings.append(_ranking(phrases, ranked))
        shared = spark.sparkContext.broadcast(list(rankings))
        counted = (texts.mapInArrow(tidy(_count_pairs(shared)), "a long, b long, n long").groupBy("a", "b")
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                   .mapInArrow(tidy(_named(shared)), "key long, left long, right long, n long"))
        left = phrases.select(F.col("key").alias("left"), "lang", "phrase", F.array_append("heads", F.col("n")).alias("heads"))
        right = phrases.select(F.col("key").alias("right"), "word", F.array_prepend("tails", F.col("n")).alias("tails"))
        phrases = written(counted.join(left, "left").join(right, "right").select(
            "key", "left", "right", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "word", "n", "heads",
            "tails"), f"phrases-{length}")
        levels.append(phrases)
    every = reduce(DataFrame.unionByName, levels)
    around = (every.select(F.explode(F.array("left", "right")).alias("key"), "n")
              .groupBy("key").agg(F.max("n").alias("around")))
    wide = "decimal(38,0)"
    cuts = F.transform(F.arrays_zip("heads", "tails"), lambda cut, k: F.struct(
        F.call_function("div", (F.lit(2_000_000).cast("decimal(7,0)") * F.col("n").cast("decimal(20,0)")),
                        cut["heads"].cast("decimal(20,0)") + cut["tails"].cast("decimal(20,0)")).alias("score"),
        k.alias("k"), cut["heads"].alias("l"), cut["tails"].alias("r")))
    kept = every.join(around, "key", "left").where(
        F.col("around").isNull() | (100 * F.col("around").cast(wide) < covered * F.col("n").cast(wide)))
    scored = kept.select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        F.col("lang").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
        F.col("words").alias("n"), F.col("score").cast("long").alias("score"))
