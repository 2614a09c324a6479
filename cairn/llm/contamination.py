"""Benchmark passages in training documents, found with an Aho-Corasick automaton.

Windows of consecutive benchmark words become the patterns of one automaton; each
document, reduced to lower-case words with single spaces, is then scanned once for
all of them together. Matches are mapped back to byte offsets of the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.text_arrays import LETTERS_DIGITS, LOWER_ASCII, text_bytes, word_spans
from cairn.llm.worker_memory import tidy

# UTF-8 bytes to lower-case word bytes or a space.
_PLAIN = np.where(LETTERS_DIGITS[LOWER_ASCII], LOWER_ASCII, 32).astype(np.uint8).tobytes()
_HITS = "array<struct<first: int, last: int, start: long, end: long, item: string>>"
_HIT = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                  ("item", pa.string())])


def plain_words(text: bytes) -> list[bytes]:
    """Words of a text: lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_PLAIN).split()


def window_automaton(items: list[tuple[str, str | None]], window: int):
    """Automaton over every ``window`` consecutive words of the items; a shorter item is one pattern."""
    import ahocorasick
    owners: dict[str, set[str]] = {}
    for item, text in items:
        words = plain_words((text or "").encode())
        for k in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[k:k + window]) + b" "
            owners.setdefault(pattern.decode("latin-1"), set()).add(item)
    automaton = ahocorasick.Automaton()
    for pattern, found in owners.items():
        automaton.add_word(pattern, (len(pattern), pattern.count(" ") - 1, sorted(found)))
    if owners:
        automaton.make_automaton()
    return automaton if owners else None


def _hits(automaton, text: bytes) -> list[tuple]:
    words = plain_words(text)
    if automaton is None or not words:
        return []
    plain = (b" " + b" ".join(words) + b" ").decode("latin-1")
    matches = list(automaton.iter(plain))
    if not matches:
        return []
    gaps = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
    starts, ends = word_spans(LOWER_ASCII[np.frombuffer(text, np.uint8)], np.array([0, len(text)]), LETTERS_DIGITS)
    found = []
    for end, (length, words_in, items) in matches:
        first = int(np.searchsorted(gaps, end - length + 1))
        last = first + words_in - 1
        found += [(first, last, int(starts[first]), int(ends[last]), item) for item in items]
    return found


def _scan(texts: DataFrame, items: list, window: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def scanned(batches):
        automaton = window_automaton(shared.value, window)
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            whole = flat.tobytes()
            hits = [_hits(automaton, whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            if batch.column("hits").null_count < batch.num_rows:
                hits = [(old or []) + new for old, new in
                        zip(map(_as_tuples, batch.column("hits").to_pylist()), hits)]
            hits = pa.array([h or None for h in hits], pa.list_(_HIT))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), hits], ["id", "text", "hits"])

    return texts.mapInArrow(tidy(scanned), texts.select("id", "text").schema.add("hits", _hits_type(texts)))


def _as_tuples(hits):
    return hits and [tuple(h.values()) for h in hits]


def _hits_type(texts: DataFrame):
    return texts.schema["hits"].dataType


def _summaries(scanned: DataFrame) -> DataFrame:
    """Word counts, distinct hit words and items of each scanned document."""

    def summed(batches):
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            starts, _ = word_spans(LOWER_ASCII[flat], offsets, LETTERS_DIGITS)
            counts = np.diff(np.searchsorted(starts, offsets))
            hit, items = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(batch.column("hits").is_valid().to_numpy(zero_copy_only=False)):
                found = batch.column("hits")[int(i)].as_py()
                marked = np.zeros(counts[i] + 1, np.int64)
                np.add.at(marked, [h["first"] for h in found], 1)
                np.add.at(marked, [h["last"] + 1 for h in found], -1)
                hit[i] = int((np.cumsum(marked) > 0).sum())
                items[i] = sorted({h["item"] for h in found})
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts.astype(np.int64)), pa.array(hit),
                 pa.array(items, pa.list_(pa.string())), batch.column("hits")],
                ["id", "n_words", "n_hit", "items", "hits"])

    kind = scanned.schema["id"].dataType.simpleString()
    return scanned.mapInArrow(tidy(summed), f"id {kind}, n_words long, n_hit long, items array<string>, hits {_HITS}")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", automaton_bytes: int = 1 << 19) -> DataFrame:
    """Benchmark windows inside every whole document.

    Returns id, n_words, n_hit (distinct words inside any occurrence), items
    (sorted ids of the items found) and hits (word numbers and UTF-8 byte range of
    each occurrence, null when there is none). Null and empty texts have no words;
    benchmark items without words match nothing, and items with equal text are all
    reported. Rows with a null item id are left out. An empty table on either side
    gives documents without hits, or no rows.

    One automaton holds up to about ``automaton_bytes`` of benchmark text. Only that
    much is sent to the executors at a time: a larger benchmark is dealt into parts,
    and the documents pass each part's automaton in turn.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"),
                                                                F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // automaton_bytes) or 1
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                             F.lit(None).cast(_HITS).alias("hits"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        texts = _scan(texts, [tuple(r) for r in chosen.collect()], window)
    return _summaries(texts).withColumnRenamed("id", id_col)
