"""Arrow text columns as byte arrays, and hashes of all their words at once.

Texts stay in the Arrow buffers Spark hands over: a chunk of documents is one
array of UTF-8 bytes plus offsets, and words, hashes and shingles of the whole
chunk come from a few array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, so powers can be undone modulo 2**64
_BYTE_VALUES = np.random.default_rng(2718).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the byte values inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
NOT_SPACE = ~byte_table((9, 13), (32, 32))
LETTERS_DIGITS = byte_table((48, 57), (97, 122), (128, 255))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its n + 1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row ranges of about ``size`` text bytes: (rows, bytes, offsets). A longer text comes alone and whole."""
    for batch in batches:
        flat, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield (batch.slice(start, end - start), flat[offsets[start]:offsets[end]],
                   offsets[start:end + 1] - offsets[start])
            start = end


def word_spans(flat: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes; no run crosses a document."""
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = is_word[flat]
    edges = inside[1:] != inside[:-1]
    starts, ends = edges & inside[1:], edges & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps)
    return _powers[which][:n]


def prefix_sums(flat: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes, with a leading zero."""
    out = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[flat] * _power("up", len(flat)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    down = _power("down", len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def document_shingles(flat: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Per document, the sorted distinct hashes of its runs of ``words`` lower-cased words.

    Words are maximal runs without ASCII white space. A text with fewer words
    gives one hash, of its whole sequence; one without words gives none.
    """
    starts, ends = word_spans(flat, offsets, NOT_SPACE)
    hashes = span_hashes(prefix_sums(LOWER_ASCII[flat]), starts, ends)
    first = np.searchsorted(starts, offsets)
    factors = [np.uint64(pow(_BASE, k, 1 << 64)) for k in range(words)]
    if len(hashes) >= words:
        runs = sum((hashes[k:len(hashes) - words + 1 + k] * factors[k] for k in range(words)),
                   np.zeros(len(hashes) - words + 1, np.uint64))
        runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            found = np.sort(runs[a:b - words + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            short = sum(int(h) * int(f) for h, f in zip(hashes[a:b], factors)) + int(b - a)
            yield mix(np.array([short % (1 << 64)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
