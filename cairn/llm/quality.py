"""Document quality by attention over passages.

A document is a bag of passages. Each passage is described by how its kinds of
characters follow each other, encoded by a small network, and weighted by a gated
attention that is learnt from the document labels alone: no passage is ever
labelled. The weighted passage representation gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.llm.sampling import bounded_sample
from cairn.llm.text_arrays import LOWER_ASCII, NOT_SPACE, chunks, prefix_sums, span_hashes, word_spans
from cairn.llm.worker_memory import tidy

PASSAGE_BYTES = 1000
TRAINING_PASSAGES = 200_000  # of all sampled documents together; a passage takes some 600 bytes on the driver
_KINDS = np.full(256, 11, np.uint8)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
                                b"\n\r\t\v\f", b".,;:?'\"-", b"!", b"|", b"#$%&*@^~=+_<>\\/`", b"()[]{}"]):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 10
FEATURES = 12 * 12 + 2


def passage_features(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a chunk of texts, and the first passage of each text (and their number).

    Every text has at least one passage. Features are the square roots of the shares
    of each pair of neighbouring character kinds, of words equal to the word before,
    and of word starts.
    """
    lengths = np.diff(offsets)
    passages = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(passages)))
    place = np.arange(len(flat)) - np.repeat(offsets[:-1], lengths)
    passage = np.repeat(first[:-1], lengths) + place // PASSAGE_BYTES
    kinds = _KINDS[flat].astype(np.int64)
    before = np.concatenate(([4], kinds[:-1]))
    before[place == 0] = 4
    out = np.zeros((first[-1], FEATURES))
    out[:, :144] = np.bincount(passage * 144 + before * 12 + kinds, minlength=first[-1] * 144).reshape(-1, 144)
    starts, ends = word_spans(flat, offsets, NOT_SPACE)
    if len(starts):
        words = span_hashes(prefix_sums(LOWER_ASCII[flat]), starts, ends)
        again = np.concatenate(([False], words[1:] == words[:-1]))
        out[:, 144] = np.bincount(passage[starts], again, first[-1])
        out[:, 145] = np.bincount(passage[starts], minlength=first[-1])
    return np.sqrt(out / np.maximum(1, out[:, :144].sum(axis=1, keepdims=True))).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document classifier."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, features: np.ndarray, hidden: int = 24, gates: int = 12, seed: int = 3) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features.shape[1], hidden), "encode0": (hidden,), "value": (hidden, gates),
                  "gate": (hidden, gates), "attend": (gates,), "classify": (hidden,), "classify0": (1,)}
        weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("0")) for k, s in shapes.items()}
        return cls(features.mean(axis=0), features.std(axis=0) + 0.02, weights)

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's output; ``first`` marks where the passages of each document start."""
        w, x = self.weights, (features - self.centre) / self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode0"])
        value, gate = np.tanh(encoded @ w["value"]), _sigmoid(encoded @ w["gate"])
        logits = (value * gate) @ w["attend"]
        sizes = np.diff(first)
        share = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first[:-1]), sizes))
        share /= np.repeat(np.add.reduceat(share, first[:-1]), sizes)
        pooled = np.add.reduceat(encoded * share[:, None], first[:-1])
        return {"x": x, "encoded": encoded, "value": value, "gate": gate, "share": share, "pooled": pooled,
                "score": _sigmoid(pooled @ w["classify"] + w["classify0"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for every weight."""
        w, at, sizes = self.weights, self.forward(features, first), np.diff(first)
        miss = (at["score"] - labels) / len(labels)
        out = {"classify": at["pooled"].T @ miss, "classify0": miss.sum(keepdims=True)}
        back = np.repeat(miss, sizes)[:, None] * w["classify"]  # towards each document's pooled passages
        pull = (at["encoded"] * back).sum(axis=1) * at["share"]
        pull -= at["share"] * np.repeat(np.add.reduceat(pull, first[:-1]), sizes)
        out["attend"] = (at["value"] * at["gate"]).T @ pull
        value = pull[:, None] * w["attend"] * at["gate"] * (1 - at["value"] ** 2)
        gate = pull[:, None] * w["attend"] * at["value"] * at["gate"] * (1 - at["gate"])
        out["value"], out["gate"] = at["encoded"].T @ value, at["encoded"].T @ gate
        encoded = (back * at["share"][:, None] + value @ w["value"].T + gate @ w["gate"].T) * (1 - at["encoded"] ** 2)
        return out | {"encode": at["x"].T @ encoded, "encode0": encoded.sum(axis=0)}

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02,
            decay: float = 1e-4) -> AttentionModel:
        """Adam over all training documents at once."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(features, first, labels).items():
                g = g + decay * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def train_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_documents: int = 6_000,
                  max_passages: int = TRAINING_PASSAGES) -> AttentionModel | None:
    """Learn from the texts of labelled documents; None when there is no label to learn from.

    At most about ``max_documents`` labels are used, drawn by a hash of the id, and fewer
    where texts are long, so what reaches the driver is bounded. Every passage of the
    documents drawn is learnt from.
    """
    known = labels.where(F.col(label_col).isNotNull())

    def drawn(most):
        chosen = bounded_sample(known, id_col, most).select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    texts = drawn(max_documents)
    n, passages = texts.agg(F.count("*"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / PASSAGE_BYTES + 1)).first()
    if n and passages > max_passages:
        texts = drawn(max(1, int(n * max_passages / passages)))

    def described(batches):
        for rows, flat, offsets in chunks(batches):
            features, first = passage_features(flat, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").cast(pa.string()), rows.column("label"),
                 pa.array([features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                ["id", "label", "features"])

    rows = texts.mapInArrow(tidy(described), "id string, label double, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r["id"])  # the same model however the rows arrive
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.cumsum([0, *map(len, bags)])
    features = np.concatenate(bags)
    return AttentionModel.untrained(features).fit(features, first, np.array([r["label"] for r in rows]))


def score_quality(documents: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Quality of every whole text: all columns given, score (0 to 1) and predicted (1 from ``threshold`` up).

    Null and empty texts are one passage without characters and are scored like any
    other. Without a model every score is 0.5. Columns named score or predicted are
    replaced. An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("score", "predicted")

    def scored(batches):
        for part, flat, offsets in chunks(batches, text_col):
            if shared.value is None:
                score = np.full(part.num_rows, 0.5)
            else:
                score = shared.value.forward(*passage_features(flat, offsets))["score"]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                [*part.schema.names, "score", "predicted"])

    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return rows.mapInArrow(tidy(scored), schema)
