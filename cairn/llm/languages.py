"""Language identification by word frequencies, with shorter and shorter letter runs for unseen words.

Known words score by their log frequency in each language. A word the training
texts never held is scored by its letter runs of five characters; if none of them
is known either, by runs of four, and so on down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.sampling import bounded_sample
from cairn.llm.shared_tables import written

_LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_RUN = 5
KEPT_WORDS = 400_000
_TERM = pa.schema([("term", pa.string()), ("lang", pa.string()), ("size", pa.int64()), ("n", pa.int64())])


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters; number signs such as ½ and ² count only beside letters."""
    runs = _LETTERS.findall(text.lower()) if text else []
    return [r for r in runs if r.isalpha() or any(map(str.isalpha, r))]


def letter_runs(word: str, size: int) -> list[str]:
    """Runs of ``size`` characters of a word between two boundary marks."""
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)] if size > 1 else list(word)


@dataclass
class LanguageModel:
    """Languages and, per known word or letter run, its log frequency in each of them."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    runs: dict[str, tuple[float, ...]]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def word_score(self, word: str) -> tuple[float, ...]:
        """Log frequencies of a word, or the mean over its longest known letter runs."""
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST_RUN, 0, -1):
            found = [self.runs[r] for r in letter_runs(word, size) if r in self.runs]
            if found:
                return tuple(sum(scores) / len(found) for scores in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = letter_words(text)
        if not words or not self.languages:
            return "und", 0.0
        if self.scores is None or len(self.known) > KEPT_WORDS:
            self.known, self.scores = {}, np.zeros((1024, len(self.languages)))
        known = self.known
        for word in set(words).difference(known):
            at = known[word] = len(known)
            if at == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[at] = self.word_score(word)
        total = self.scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_shares(rows: list, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Add-half smoothed log frequency of each term within its language."""
    at = {name: i for i, name in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for term, lang, n in rows:
        counts.setdefault(term, np.full(len(languages), 0.5))[at[lang]] += n
    total = sum(counts.values(), np.zeros(len(languages)))
    return {term: tuple(np.log(c / total).tolist()) for term, c in counts.items()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TERM.types)], _TERM.names)


def train_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    max_documents: int = 5_000, max_terms: int = 40_000) -> LanguageModel:
    """Learn the languages named in ``lang_col`` from whole texts.

    At most about ``max_documents`` labelled texts are read, and each language keeps
    its ``max_terms`` commonest words and as many letter runs, which bounds the model
    sent to the executors. Rows with a null text or language teach nothing.
    """
    rows = bounded_sample(labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()),
                          id_col, max_documents).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def words_of(batches):
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words.setdefault(lang, Counter()).update(letter_words(text))
            yield _batch([(w, lang, 0, n) for lang, counts in words.items() for w, n in counts.items()])

    def runs_of(batches):
        for batch in batches:
            runs: Counter = Counter()
            for word, lang, n in zip(*(batch.column(c).to_pylist() for c in ("term", "lang", "n"))):
                for size in range(1, LONGEST_RUN + 1):
                    for run in letter_runs(word, size):
                        runs[run, lang, size] += n
            yield _batch([(*key, n) for key, n in runs.items()])

    kind = "term string, lang string, size long, n long"
    summed = lambda terms: terms.groupBy("term", "lang", "size").agg(F.sum("n").alias("n"))
    words = written(summed(rows.mapInArrow(words_of, kind)), "words")
    counts = words.union(summed(words.mapInArrow(runs_of, kind)))
    order = Window.partitionBy("lang", F.col("size") > 0).orderBy(F.desc("n"), "term", "size")
    best = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_terms)
    found = best.select("term", "lang", "size", "n").collect()
    languages = sorted({r["lang"] for r in found})
    words = _log_shares([(r["term"], r["lang"], r["n"]) for r in found if r["size"] == 0], languages)
    runs = {}
    for size in range(1, LONGEST_RUN + 1):
        runs |= _log_shares([(r["term"], r["lang"], r["n"]) for r in found if r["size"] == size], languages)
    return LanguageModel(languages, words, runs)


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language of every whole text: id, lang_pred and score, the probability of that language.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text
    under a model without languages. Ties go to the first language by name. Repeated
    rows are each scored; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
