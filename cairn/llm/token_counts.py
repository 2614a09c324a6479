"""Token counts of whole texts under a byte-level vocabulary, by the whole-token shortcut.

A vocabulary string that encodes alone as its own single token is proven so once,
when the vocabulary is loaded. A text is cut into pre-tokens; each one found
among the proven strings counts 1 without any merging, and only the rest go
through the library's merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, filterfalse

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from cairn.llm.text_arrays import text_bytes
from cairn.llm.tokenizing import KEPT_WORDS, TRAILING_MARKS, load_tokenizer

# Pre-token pattern of the byte-level vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Between two visible characters a lone space always starts a new pre-token, so a text may be cut there.
_CUT = re.compile(r" (?<=\S )(?=\S)")
# Characters on which every Unicode version agrees: others take the library's own split.
_SETTLED = regex.compile(r"[\u0000-ɏ‐-‧€]*")


@lru_cache(maxsize=2)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as one token, proven once per worker."""
    tokenizer, pattern = load_tokenizer(path), regex.compile(PRE_TOKENS)
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = range(tokenizer.get_vocab_size(with_added_tokens=True))
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
               if s and "�" not in s]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded)
                     if len(e.ids) == 1 and s not in added and pattern.fullmatch(s))


class TokenCounter:
    """Counts per text piece, remembered for the life of the counter: one task."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.pattern = regex.compile(PRE_TOKENS)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.space = self.alphabet.pre_tokenize_str(" ")[0][0]
        self.whole = whole_tokens(path)
        self.model = self.tokenizer.model
        self.merged: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _merge(self, pre_token: str) -> int:
        """Tokens of one pre-token: its bytes in the vocabulary's alphabet, merged by the library's model."""
        if pre_token.isascii() and pre_token.isprintable():
            mapped = pre_token.replace(" ", self.space)
        else:
            mapped = self.alphabet.pre_tokenize_str(pre_token)[0][0]
        return len(self.model.tokenize(mapped))

    def _count(self, pre_token: str) -> int:
        if pre_token in self.whole:
            return 1
        if pre_token not in self.merged:
            self.merged[pre_token] = self._merge(pre_token)
        return self.merged[pre_token]

    def _learn(self, pieces: set[str]) -> None:
        """Count new pieces: proven pre-tokens directly, the rest by merging each distinct one once."""
        count, direct = self._count, []
        for piece in pieces:
            if any(a in piece for a in self.added) or not (piece.isascii() or _SETTLED.fullmatch(piece)):
                direct.append(piece)
                continue
            letters = piece.rstrip(TRAILING_MARKS)
            if letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):
                self.pieces[piece] = count(letters) + (count(piece[len(letters):]) if len(letters) < len(piece) else 0)
            else:
                self.pieces[piece] = sum(map(count, self.pattern.findall(piece)))
        encoded = self.tokenizer.encode_batch_fast(direct, add_special_tokens=False)
        self.pieces.update((piece, len(e.ids)) for piece, e in zip(direct, encoded))

    def __call__(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; null counts like an empty text."""
        split = []
        for text in texts:
            parts = _CUT.split(text or "")
            split.append([parts[0], *[" " + p for p in parts[1:]]] if parts[0] else [])
        for kept in (self.pieces, self.merged):
            if len(kept) > KEPT_WORDS:
                kept.clear()
        self._learn(set(filterfalse(self.pieces.__contains__, chain.from_iterable(split))))
        return [sum(map(self.pieces.__getitem__, s)) for s in split]


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    Counts equal the tokenizers library's without begin, end or padding tokens;
    strings of special tokens inside a text count as the library counts them.
    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are each
    counted; other columns are ignored; an empty table gives an empty result.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def counted(batches):
        counter = TokenCounter(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                _, offsets = text_bytes(part.column("text"))
                counts = counter(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(offsets[1:] - offsets[:-1]), pa.array(counts, pa.int64())],
                    ["id", "n_bytes", "n_tokens"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
