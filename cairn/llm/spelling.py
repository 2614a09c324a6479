"""Spelling variants: words one edit apart, grouped under their commonest form.

Words that share one half meet in a group. Inside it the words stand in sorted order,
and every word is compared with the list from its first letter on: neighbours that
share a prefix share the rows of the edit matrix for it, of which only the three
cells around the diagonal are kept, and a stretch of the list whose shared prefix is
already more than one edit away is skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.groups import in_blocks, whole_groups
from cairn.llm.shared_tables import written

LETTER_RUN = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
QUERIES_AT_ONCE = 2000


def letter_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 1) -> DataFrame:
    """One row (id, word) per run of at least ``least`` Latin letters, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTER_RUN}{{{least},}}"), F.lit(0))
    return documents.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).select(
        "id", F.translate("word", UPPER, LOWER).alias("word"))


def word_counts(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Occurrences n of every word with enough letters and occurrences."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _shared_prefixes(letters: np.ndarray, at: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it; -1 at the start of a group."""
    shared = np.full(len(at) + 1, -1)
    open_ = np.setdiff1d(np.arange(len(at)), first)
    depth = 0
    while len(open_):
        shared[open_] = depth
        open_ = open_[np.minimum(size[open_], size[open_ - 1]) > depth]
        open_ = open_[letters[at[open_] + depth] == letters[at[open_ - 1] + depth]]
        depth += 1
    return shared


def one_edit_pairs(words: list[str], cuts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of words one insertion, deletion or replacement apart, within each group.

    ``cuts`` are the starts of the groups and the number of words; the words of a group are distinct and sorted.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le") + bytes(4), np.uint32)
    size = np.fromiter(map(len, words), np.int64, len(words))
    at = np.cumsum(size) - size
    shared = _shared_prefixes(letters, at, size, cuts[:-1])
    ends = np.repeat(cuts[1:], np.diff(cuts))

    def differs(word, place, letter):
        return (place >= size[word]) | (letters[np.minimum(at[word] + place, len(letters) - 1)] != letter)

    for start in range(0, len(words), QUERIES_AT_ONCE):
        word = np.arange(start, min(start + QUERIES_AT_ONCE, len(words)))
        # The words low..high of the list share their first ``depth`` letters. Their distances to the
        # first depth - 1, depth and depth + 1 letters of ``word`` are the three cells of a row.
        low, high = word + 1, ends[word]
        before, same, after = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
        depth, open_ = 0, low < high
        while open_.any():
            word, low, high, before, same, after = (x[open_] for x in (word, low, high, before, same, after))
            longer = size[word] - depth
            distance = np.select([longer == -1, longer == 0, longer == 1], [before, same, after], 2)
            ended = size[low] == depth
            hit = ended & (distance == 1)
            yield word[hit], low[hit]
            low = low + ended
            # Each stretch falls apart where neighbours share no more than ``depth`` letters.
            borders = np.flatnonzero(shared <= depth)
            first = np.searchsorted(borders, low, "right")
            parts = np.where(low < high, np.searchsorted(borders, high) - first + 1, 0)
            parent = np.repeat(np.arange(len(word)), parts)
            part = np.arange(len(parent)) - np.repeat(np.cumsum(parts) - parts, parts)
            border = first[parent] + part
            low, high = np.where(part == 0, low[parent], borders[border - 1]), borders[border]
            word, before, same, after = (x[parent] for x in (word, before, same, after))
            letter = letters[at[low] + depth]
            before = np.minimum(before + differs(word, depth - 1, letter), same + 1)
            same = np.minimum(np.minimum(same + differs(word, depth, letter), after + 1), before + 1)
            after = np.minimum(after + differs(word, depth + 1, letter), same + 1)
            depth += 1
            open_ = np.minimum(np.minimum(before, same), after) <= 1


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, cuts in whole_groups(batches):
        words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        for i, j in one_edit_pairs(words.to_pylist(), cuts):
            wanted = (low[i] == high[i]) | (block[i] != block[j])
            i, j = np.concatenate([i[wanted], j[wanted]]), np.concatenate([j[wanted], i[wanted]])
            yield pa.RecordBatch.from_arrays([words.take(pa.array(i)), words.take(pa.array(j)), pa.array(n[j])],
                                             ["word", "near", "near_n"])


def _half_keys(shorter: Column) -> list[Column]:
    """Groups of a word in pairs whose shorter word has this length: one edit leaves one half as it is."""
    half = F.floor(shorter / 2).cast("int")
    return [F.xxhash64(F.lit("first"), shorter, F.left("word", half)),
            F.xxhash64(F.lit("last"), shorter, F.right("word", shorter - half))]


def spelling_variants(words: DataFrame, factor: int = 10, block_rows: int = 8192) -> DataFrame:
    """Near words and forms of every word of ``words(word, n)``, where words are distinct.

    Two words are near if one inserted, deleted or replaced character makes them
    equal. A word's form is its commonest near word (ties: first in code-point order)
    if that occurs at least ``factor`` times (2 or more) as often. Returns word, form, root (the
    last word reached by following forms; the word itself without one), n, n_near and
    form_n. Null words are left out, and an empty table gives no rows.
    """
    vocabulary = written(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    length = F.char_length("word")
    keys = F.array_distinct(F.array(*_half_keys(length), *_half_keys(length - 1)))
    members = vocabulary.select(F.explode(keys).alias("key"), F.struct("word", "n").alias("id"))
    groups = in_blocks(members, block_rows).select("key", "low", "high", "block", "id.word", "id.n")
    pairs = (groups.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "word")
             .mapInArrow(_near_words, "word string, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.distinct().groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    table = written(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step to a form multiplies n, so a chain has few steps, and each pass doubles those taken.
    steps = log(max(vocabulary.agg(F.max("n")).first()[0] or 1, 1), factor) + 1
    for _ in range(ceil(log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                        "roots")
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
