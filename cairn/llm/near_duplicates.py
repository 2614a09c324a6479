"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its word shingles and a MinHash signature. Bands
of whole minima bring likely pairs into common buckets; there only the low bits
of each minimum are compared, packed into a few machine words, and a bit count
gives the similarity after correcting for chance matches. Families of texts that
look alike are then compared on their full shingle sets, so every link reported
is exact.

Equal sets are collapsed before anything is compared, and groups of any size are
worked in pairs of bounded blocks. Only a spanning tree of the links leaves a
block, never all its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import components
from cairn.llm.groups import Forest, gathered, in_blocks, pairs_in_groups, whole_groups
from cairn.llm.shared_tables import written
from cairn.llm.text_arrays import chunks, document_shingles, mix
from cairn.llm.worker_memory import tidy

HASHES = 128
BITS = 4  # kept of each minimum
ROWS, BANDS = 5, 25  # a pair at similarity 0.8 misses every band once in 20,000
_FACTORS = np.random.default_rng(31).integers(1, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(37).integers(1, 1 << 32, HASHES, dtype=np.uint32)
_LOW_BITS = np.uint64(0x1111111111111111)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash minima (sets by hashes) of non-empty sets of 64-bit values."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((values ^ _SHIFTS[k]) * _FACTORS[k], starts)
    return out


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, 16 of them to a 64-bit word."""
    low = (mix(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(len(least), -1, 16)
    return np.bitwise_or.reduce(low << (np.arange(16, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures, corrected for low bits that agree by chance."""
    apart = a ^ b
    apart = (apart | (apart >> np.uint64(1)) | (apart >> np.uint64(2)) | (apart >> np.uint64(3))) & _LOW_BITS
    equal = 1 - np.bitwise_count(apart).sum(axis=1) / HASHES
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    """One row per document: set size, digest of the set, packed bits, band keys."""

    def signed(batches):
        for rows, flat, offsets in chunks(batches):
            sets = list(document_shingles(flat, offsets, words))
            filled = [s for s in sets if len(s)]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            bits, bands = [None] * len(sets), [None] * len(sets)
            if filled:
                least = minima(filled)
                keys = np.zeros((len(filled), BANDS), np.uint64)
                for r in range(ROWS):
                    keys = mix(keys ^ least[:, r * BANDS:(r + 1) * BANDS])
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                places = [i for i, s in enumerate(sets) if len(s)]
                for i, packed, key in zip(places, packed_bits(least), keys):
                    bits[i], bands[i] = packed.tobytes(), key
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bits", "bands"])

    return documents.mapInArrow(tidy(signed), "id long, n_shingles long, digest binary, bits binary, bands array<long>")


def _alike(blocks: DataFrame, least_estimate: float) -> DataFrame:
    """Spanning trees of the pairs in common buckets whose packed bits look similar enough."""

    def compared(batches):
        for table, cuts in whole_groups(batches):
            ids, block, low, high = (table.column(c).to_numpy() for c in ("id", "block", "low", "high"))
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            forest = Forest(len(ids))
            for i, j in pairs_in_groups(cuts, block, low, high):
                apart = forest.root[i] != forest.root[j]
                i, j = i[apart], j[apart]
                near = estimated_similarity(bits[i], bits[j]) >= least_estimate
                forest.join(i[near], j[near])
            a, b = forest.edges()
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return gathered(blocks).mapInArrow(tidy(compared), "a long, b long")


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Exact intersection sizes of every pair of sets, as products of 0/1 rows over the values they share."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    out = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, (start, start + columns))
        part = np.zeros((len(sets), min(columns, int(shared.sum()) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def _confirmed(blocks: DataFrame, percent: int) -> DataFrame:
    """Spanning trees of the pairs whose full sets reach the similarity."""

    def compared(batches):
        for table, cuts in whole_groups(batches):
            ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
            within = table.column("low").to_numpy() == table.column("high").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            forest = Forest(len(ids))
            for start, end in zip(cuts[:-1], cuts[1:]):
                both = overlaps(sets[start:end])
                union = sizes[start:end, None] + sizes[None, start:end] - both
                linked = 100 * both >= percent * union
                if not within[start]:
                    linked &= block[start:end, None] != block[None, start:end]
                i, j = np.nonzero(np.triu(linked, 1))
                forest.join(i + start, j + start)
            a, b = forest.edges()
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return gathered(blocks).mapInArrow(tidy(compared), "a long, b long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, block_rows: int = 1024, slack: float = 0.2) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles overlap by at least ``percent`` of their union.

    Returns id, n_shingles, component_id (smallest id reachable over links, the
    document itself included) and kept (the document has that id). Pairs are
    compared in full when their estimate is within ``slack`` below the limit,
    five standard errors. Null and empty texts have no shingles and link with
    nothing; a text of fewer words is one shingle. Repeated rows of an id fall
    together. An empty table gives an empty result; other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(_signatures(texts, words), "signatures")
    same = signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    firsts = signed.join(same, (signed["id"] == same["first"]) & (signed["digest"] == same["digest"]), "left_semi")
    buckets = firsts.select("id", F.explode("bands").alias("key"))
    likely = in_blocks(buckets, 2 * block_rows).join(firsts.select("id", "bits"), "id")
    families = components(_alike(likely, percent / 100 - slack))
    families = written(families.select(F.col("component").alias("key"), F.col("node").alias("id")), "families")

    def shingled(batches):
        for rows, flat, offsets in chunks(batches):
            sets = [s.tobytes() for s in document_shingles(flat, offsets, words)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    members = texts.join(families.select("id"), "id", "left_semi")
    sets = members.mapInArrow(tidy(shingled), "id long, shingles binary")
    linked = components(_confirmed(in_blocks(families, block_rows).join(sets, "id"), percent))
    found = same.join(linked, same["first"] == linked["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("component_id"))
    out = signed.join(found, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))
