"""The training text pipeline on a small made-up corpus with repeated rows and missing ids."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder of made-up documents: good ones from id 0, shouted ones from id 500."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [(k, sentence(k, 150)) for k in range(40)] + [
        (500 + k, sentence(500 + k, 150).replace(" ", "!! ").upper()) for k in range(20)]
    labels = [(k, int(k < 500)) for k, _ in texts]
    texts += [texts[3], texts[3], (50, sentence(50, 9)), (50, sentence(50, 9)),  # repeated rows, long and short
              (60, texts[4][1]), (None, texts[5][1]),  # copies of other documents
              (90, texts[6][1]), (90, sentence(90, 150)),  # one id with a copy and a text of its own
              (None, sentence(70, 150)), (None, sentence(70, 150)), (None, sentence(71, 150)),
              (None, sentence(72, 150)), (80, sentence(80, 150))]
    rows = [(k, text, "en", "s", len(text)) for k, text in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
    items = [(k, " ".join(sentence(k, 150).split()[20:40])) for k in (72, 80)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_every_stage_keeps_each_document_once(spark, corpus):
    good = {(k, sentence(k, 150)) for k in (*range(40), 90)} | {(50, sentence(50, 9))} | {
        (None, sentence(k, 150)) for k in (70, 71)}
    marked = {(None, sentence(72, 150)), (80, sentence(80, 150))}
    docs = corpus_pipeline.read_table(spark, corpus, "documents")
    for (_, stage), wanted in zip(corpus_pipeline.STAGES[:4], (None, good | marked, good | marked, good)):
        docs = corpus_pipeline.written(stage(spark, docs, corpus), "stage")
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        if wanted is None:
            assert len(rows) == 53 and set(rows) >= good | marked
        else:
            assert len(rows) == len(wanted) and set(rows) == wanted


def test_packed_sequences_hold_the_token_ids(spark, corpus):
    docs = corpus_pipeline.read_table(spark, corpus, "documents")
    rows = corpus_pipeline.packed_sequences(spark, docs, corpus).collect()
    tokenizer = Tokenizer.from_file(corpus_pipeline.tokenizer_path(corpus_pipeline.WORD_TOKENIZER))
    wanted = [[*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect()]
    assert all((len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32) for r in rows)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == sorted(wanted)
