"""Token ids of whole texts through the tokenizers library, with repeated words encoded once.

Where a vocabulary drops white space, no token reaches across it, so the ids of
a text are those of its space-separated words in order. Each distinct word then
goes through the library once per task instead of at every occurrence. A task makes
its own encoder, so the words it remembers are freed with it and do not add up in
Python workers that Spark keeps for later stages. Only the first words a worker
meets, the common ones among them, stay for its next tasks. Words of Latin, Greek or
Cyrillic letters skip the library's normalising and splitting, which change each
letter on its own, and go straight to its merges.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

KEPT_WORDS = 400_000
COMMON_WORDS = COMMON_PARTS = 150_000
LONG_WORD = 64
_CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")  # str.split() cuts here, tokenizers do not


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """A tokenizer file as the tokenizers library reads it, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def common_parts(path: str) -> dict[str, bytes]:
    """Ids of up to ``COMMON_PARTS`` words without their marks, shared by the tasks of a worker."""
    return {}


@lru_cache(maxsize=1)
def common_words(path: str) -> dict[str, bytes]:
    """Ids of up to ``COMMON_WORDS`` words as they stand in texts, shared by the tasks of a worker."""
    return {}


# Marks that may trail a word; cut off, they leave fewer distinct words to merge.
TRAILING_MARKS = ".,;:!?|#$%&*)\"-"


def drops_white_space(tokenizer) -> bool:
    """Whether words, and marks behind letters, encode alike alone and between any white space."""
    words = ["The", "of.", "it's", "12", "é,", "!?"]
    apart = [i for w in ("of", ".", "é", ",!?") for i in tokenizer.encode(w, add_special_tokens=False).ids]
    if tokenizer.encode("of. é,!?", add_special_tokens=False).ids != apart:
        return False
    alone = [i for w in words for i in tokenizer.encode(w, add_special_tokens=False).ids]
    return all(tokenizer.encode(gap.join(words) + gap, add_special_tokens=False).ids == alone
               for gap in (" ", "  ", "\n", " \t\n"))


def letter_spellings(tokenizer) -> dict[int, str]:
    """How the library spells Latin, Greek and Cyrillic letters before it merges, for ``str.translate``.

    Letters that do not stay one part are left out, such as the dotted capital I, whose small form
    ends in a mark. Empty where words are not spelled letter by letter.
    """
    def spelled(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    found = {c: spelled(c) for c in map(chr, range(ord("A"), 0x530)) if c.isalpha()}
    letters = {c: parts[0] for c, parts in found.items() if len(parts) == 1}
    words = ["".join(letters), "aΣ"]  # a capital sigma can change at the end of a word
    if any(spelled(w) != ["".join(map(letters.get, w))] for w in words if letters.keys() >= set(w)):
        return {}
    return {ord(c): part for c, part in letters.items()}


def encode_whole(tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class WordIds(dict[str, bytes]):
    """Ids of words; a word that is looked up for the first time is encoded then."""

    def __init__(self, path: str, added: list[str]):
        self.common, self.common_parts = common_words(path), common_parts(path)
        super().__init__(self.common)
        self.tokenizer, self.added = load_tokenizer(path), added
        self.merges = self.tokenizer.model.tokenize
        self.spellings = letter_spellings(self.tokenizer)
        self.letters = frozenset(map(chr, self.spellings))
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        if len(self.common) < COMMON_WORDS:
            self.common[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a new word; letters are merged once for all the marks that follow them."""
        letters = word.rstrip(TRAILING_MARKS)
        if letters and len(word) <= LONG_WORD and self.letters.issuperset(letters):
            return self._part(letters) + self._part(word[len(letters):]) if letters != word else self._part(word)
        if len(word) > LONG_WORD or any(a in word for a in self.added):
            return encode_whole(self.tokenizer, word)
        return self._merge(word)

    def _part(self, part: str) -> bytes:
        found = self.common_parts.get(part) or self.parts.get(part)
        if found is None:
            found = self._merge(part)
            (self.common_parts if len(self.common_parts) < COMMON_PARTS else self.parts)[part] = found
        return found

    def _merge(self, part: str) -> bytes:
        """Ids of a word or a part of it: normalised and split by the library, each piece merged by its model."""
        if self.letters.issuperset(part):
            return array("I", [t.id for t in self.merges(part.translate(self.spellings))]).tobytes()
        tokenizer = self.tokenizer
        part = tokenizer.normalizer.normalize_str(part) if tokenizer.normalizer else part
        return array("I", [t.id for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(part)
                           for t in self.merges(piece)]).tobytes()

    def shrink(self) -> None:
        """Forget rare words once more than ``KEPT_WORDS`` of them are known."""
        if len(self) > COMMON_WORDS + KEPT_WORDS:
            self.clear()
            self.update(self.common)
        if len(self.parts) > KEPT_WORDS:
            self.parts.clear()


class TextEncoder:
    """Encodes texts to 32-bit little-endian ids in bytes; ids equal those of the library on the whole text."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # An added token of letters and marks alone could hide in any word, so whole texts go to the library then.
        hidden = any((a.rstrip(TRAILING_MARKS) or "a").isalpha() for a in added)
        self.words = WordIds(path, added) if drops_white_space(self.tokenizer) and not hidden else None

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null is encoded like an empty text."""
        texts = [t or "" for t in texts]
        if self.words is None:
            return [encode_whole(self.tokenizer, t) for t in texts]
        self.words.shrink()
        get = self.words.__getitem__
        return [encode_whole(self.tokenizer, t) if _CONTROL_SEPARATORS.search(t) else b"".join(map(get, t.split()))
                for t in texts]
