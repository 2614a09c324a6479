"""Passages repeated anywhere in a corpus, found exactly on the Burrows-Wheeler transform.

Two equal strings of the minimum length hold the same smallest fingerprint at the
same place, so every text is cut into stretches whose strings share one, and only
stretches with a common fingerprint are compared. Equal stretches repeat as a whole
and are collapsed; the others are sorted together as suffixes. There, intervals of
suffixes with a common prefix grow backwards by one character at a time, breadth
first: each round fixes where the common prefix of neighbours ends at exactly that
length, and after the minimum length whatever is not yet separated repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.shared_tables import written
from cairn.llm.text_arrays import chunks, mix, prefix_sums, span_hashes, text_bytes
from cairn.llm.worker_memory import tidy

GRAM = 48  # bytes under one fingerprint
SORTED_BYTES = 1 << 20  # gathered for one suffix sort
LARGEST_GROUP = 1 << 22  # of one fingerprint that is sorted in one task; takes some 50 bytes of memory a byte
_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in every window (the last one among equals)."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    # The place of each minimum: windows share it in runs, so it is looked up once a run.
    found = np.empty(len(least), np.int64)
    cuts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    ends = np.append(cuts[1:], len(least))
    for a, b in zip(cuts.tolist(), ends.tolist()):
        places = np.flatnonzero(values[a:b + width - 1] == least[a]) + a
        found[a:b] = places[0] if len(places) == 1 else places[
            np.searchsorted(places, np.arange(a, b) + width, "left") - 1]
    return found


def stretches(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings of ``length`` bytes that share their smallest fingerprint.

    Returns the document number, first and last string start within it, fingerprint
    and a hash of all bytes from the first start to the end of the last string.
    """
    if len(flat) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(flat)
    at = np.arange(len(flat) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    place = _window_least(grams, length - GRAM + 1)
    owner = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + length <= offsets[owner + 1]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(place)) - 1
    first, last = first[inside[first]], last[inside[first]]
    return (owner[first], first - offsets[owner[first]], last - offsets[owner[first]], grams[place[first]],
            span_hashes(sums, first, last + length))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by doubling the sorted length."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    fresh = np.ones(n + 1, bool)
    fresh[1:-1] = key[1:] != key[:-1]
    del key
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh[:-1], np.arange(n, dtype=np.int32), 0))
    done = 8
    while done < depth:
        tied = np.flatnonzero(~(fresh[:-1] & fresh[1:]))
        if not len(tied):
            break
        suffixes = order[tied]
        key = rank[suffixes].astype(np.int64) * (n + 1) + rank[np.minimum(suffixes + done, n)] + 1
        by = np.argsort(key)
        order[tied], key = suffixes[by], key[by]
        fresh[tied[1:]] |= key[1:] != key[:-1]
        start = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        rank[order[tied]] = start
        done *= 2
    return order


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each position also starts elsewhere in ``text``.

    ``text`` should end its parts with byte 255, which UTF-8 never uses.
    """
    # The end of the text becomes a character of its own, below all others.
    order = np.concatenate((np.array([len(text)], np.int32), suffix_order(text, length)))
    before = np.concatenate([text.astype(np.uint16) + np.uint16(1), np.zeros(1, np.uint16)])[order - 1]
    n = len(order)
    sorted_ = np.argsort(before, kind="stable").astype(np.int32)
    step = np.empty(n, np.int32)
    step[sorted_] = np.arange(n, dtype=np.int32)  # row of a suffix -> row of the suffix one character longer
    same = before[sorted_][1:] == before[sorted_][:-1]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[sorted_[1:][same]] = sorted_[:-1][same]
    following[sorted_[:-1][same]] = sorted_[1:][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        rows = np.arange(sizes.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        starts = np.sort(step[rows[previous[rows] < np.repeat(low, sizes)]])
        ends = np.sort(step[rows[following[rows] >= np.repeat(high, sizes)]]) + 1
        fresh = ~parted[ends]
        low, high = starts[fresh], ends[fresh]
        parted[high] = True
        if not len(low):
            break
    out = np.zeros(n, bool)
    out[order] = ~(parted[:-1] & parted[1:])
    return out[:-1]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of byte ranges; ranges that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate(([True], starts[1:] > reach[:-1]))
    return list(zip(starts[fresh].tolist(), reach[np.append(np.flatnonzero(fresh)[1:], len(starts)) - 1].tolist()))


def _sort_groups(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated string starts in each distinct stretch, from suffix sorts over whole fingerprint groups."""

    def ranges(group):
        text = np.frombuffer(b"\xff".join([p[2] for p in group]) + b"\xff", np.uint8)
        again = repeated_starts(text, length)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], again, [False])).astype(np.int8)))
        at, found = 0, []
        for key, content, data in group:
            a, b = np.searchsorted(edges, (at, at + len(data) - length + 1))
            bounds = edges[a:b]
            if a % 2:
                bounds = np.concatenate(([at], bounds))
            if len(bounds) % 2:
                bounds = np.append(bounds, at + len(data) - length + 1)
            found += [(key, content, int(s - at), int(e - at - 1)) for s, e in bounds.reshape(-1, 2) if e > s]
            at += len(data) + 1
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["gram", "content", "from", "to"])

    def sorted_(batches):
        group, size = [], 0
        for batch in batches:
            for key, content, data in zip(*(batch.column(c).to_pylist() for c in ("gram", "content", "data"))):
                if size >= SORTED_BYTES and key != group[-1][0]:
                    yield ranges(group)
                    group, size = [], 0
                group.append((key, content, data))
                size += len(data)
        if group:
            yield ranges(group)

    return (pieces.repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(tidy(sorted_), "gram long, content long, `from` long, `to` long"))


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same for fingerprint groups too large for one task: their strings are counted one by one."""

    def hashed(batches):
        for batch in batches:
            for key, content, data in zip(*(batch.column(c).to_pylist() for c in ("gram", "content", "data"))):
                starts = np.arange(len(data) - length + 1)
                strings = span_hashes(prefix_sums(np.frombuffer(data, np.uint8)), starts, starts + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), key)), pa.array(np.full(len(starts), content)), pa.array(starts),
                     pa.array(strings.astype(np.int64))], ["gram", "content", "from", "string"])

    strings = pieces.mapInArrow(tidy(hashed), "gram long, content long, `from` long, string long")
    again = strings.groupBy("gram", "string").agg(F.count("*").alias("n")).where("n > 1")
    # Neighbouring starts become one range.
    place = F.row_number().over(Window.partitionBy("gram", "content").orderBy("from"))
    found = strings.join(again, ["gram", "string"]).select("gram", "content", "from", (F.col("from") - place).alias("run"))
    return found.groupBy("gram", "content", "run").agg(F.min("from").alias("from"), F.max("from").alias("to")).drop("run")


def repeated_ranges(documents: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with any, the byte ranges covered by strings of ``length`` bytes that start twice or more."""
    if length < 2 * GRAM:
        raise ValueError(f"strings shorter than {2 * GRAM} bytes are not supported")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches):
        for rows, flat, offsets in chunks(batches):
            owner, first, last, gram, content = stretches(flat, offsets, length)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(owner)), pa.array(first), pa.array(last),
                 pa.array(gram.astype(np.int64)), pa.array(content.astype(np.int64))],
                ["id", "first", "last", "gram", "content"])

    found = written(texts.mapInArrow(tidy(cut), f"id {kind}, first long, last long, gram long, content long"), "stretches")
    contents = found.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "first", "last")).alias("at"))
    shared = contents.groupBy("gram").agg(F.sum("copies").alias("all"), F.count("*").alias("kinds"),
        (F.sum(F.expr(f"at.last - at.first + {length}")) > LARGEST_GROUP).alias("large")).where("all > 1")
    contents = written(contents.join(shared, "gram"), "contents")

    wanted = contents.where("kinds > 1").groupBy("at.id").agg(
        F.collect_list(F.struct("gram", "content", "large", F.col("at.first"), F.col("at.last"))).alias("cuts"))

    def copied(batches):
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            whole = flat.tobytes()
            for begin, cuts in zip(offsets[:-1], batch.column("cuts").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c["gram"] for c in cuts]), pa.array([c["content"] for c in cuts]),
                     pa.array([whole[begin + c["first"]:begin + c["last"] + length] for c in cuts], pa.binary()),
                     pa.array([c["large"] for c in cuts])], ["gram", "content", "data", "large"])

    data = written(texts.join(wanted, "id").select("text", "cuts").mapInArrow(
        tidy(copied), "gram long, content long, data binary, large boolean"), "edges")
    partly = _sort_groups(data.where("not large").drop("large"), length).union(
        _count_strings(data.where("large").drop("large"), length))
    whole = contents.where("copies > 1").select(
        "gram", "content", F.lit(0).cast("long").alias("from"), (F.col("at.last") - F.col("at.first")).alias("to"))
    again = written(whole.union(partly.join(whole, ["gram", "content"], "left_anti")), "repeats")
    spans = found.join(again, ["gram", "content"]).select(
        "id", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("end"))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")).withColumnRenamed("id", id_col)


def without_repeats(documents: DataFrame, length: int = 400, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Texts without any byte that lies in a string of ``length`` bytes starting twice or more in the corpus.

    Returns id, n_bytes, n_removed, spans (the maximal removed byte ranges), kept
    (the remaining bytes) and text (the same without characters cut in half). Strings
    are judged on the input, all copies go, and no string crosses two documents. Null
    counts as empty; ids must be unique; an empty table gives an empty result.
    """
    ranges = repeated_ranges(documents, length, id_col, text_col).withColumnRenamed(id_col, "id")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ranges, "id", "left")

    def removed(batches):
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            whole, kept, spans, clean = flat.tobytes(), [], [], []
            some = batch.column("ranges").is_valid().to_numpy(zero_copy_only=False)
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                text = whole[a:b]
                gone = []
                if some[k]:
                    values = batch.column("ranges")[k].values
                    gone = _merged(values.field("start").to_numpy(), values.field("end").to_numpy())
                    cuts = [0, *(x for span in gone for x in span), len(text)]
                    text = b"".join(text[s:e] for s, e in zip(cuts[::2], cuts[1::2]))
                kept.append(text)
                spans.append(gone)
                clean.append(text.decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(offsets[1:] - offsets[:-1]),
                 pa.array([sum(e - s for s, e in gone) for gone in spans], pa.int64()), pa.array(spans, _RANGES),
                 pa.array(kept, pa.binary()), pa.array(clean, pa.string())],
                ["id", "n_bytes", "n_removed", "spans", "kept", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(tidy(removed), f"id {kind}, n_bytes long, n_removed long, "
                                     "spans array<struct<start: long, end: long>>, kept binary, text string"
                            ).withColumnRenamed("id", id_col)
