"""Text operators against the tokenizers library, plain loops and held-out labels."""

from __future__ import annotations

import gzip
import os
import re
import weakref
import zlib
from datetime import datetime

import numpy as np
import pytest

from cairn.llm.contamination import find_contamination
from cairn.llm.languages import identify_languages, letter_words, train_languages
from cairn.llm.packing import pack_documents, plan_sequences
from cairn.llm.quality import score_quality, train_quality
from cairn.llm.range_coder import decode_blocks, encode_blocks, overall_shares
from cairn.llm.token_counts import count_tokens
from cairn.llm.token_store import pack_segment, read_tokens, unpack_segment, write_tokens
from cairn.llm.tokenizing import TextEncoder
from cairn.llm.web_archive import archive_index, damaged_records, gzip_member, warc_records, write_archive
from tests.llm.conftest import sentence


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def word_ids(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_the_library(documents, texts, nothing):
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in count_tokens(documents, path).collect():
        text = texts[r.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024)
    assert count_tokens(nothing, path).count() == 0


def test_word_ids_equal_the_library():
    """Made-up words of every letter up to Cyrillic, with marks, accents of their own, digits, other scripts and special tokens."""
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    letters = [chr(c) for c in range(ord("A"), 0x560) if chr(c).isalpha()]
    texts = [" ".join(letters), " ".join(f"Th{c}s{c}. {c}{c}ing!?" for c in letters), "".join(letters),
             "e\u0301te\u0301, E\u0301. \u0130stanbul \u0130. a\u0300, \ufb01n.", "it's we'LL. 'S x'd, a.b .,a 12.5% x2, ½.",
             "\u0394\u03a3. \u041c\u0438\u0440, \u4e2d\u6587. \u00aa\u00ba.", "a<|endoftext|>, <|endoftext|>. |endoftext|", "z" * 90 + ".", "", "é " * 700]
    assert TextEncoder(path)([*texts, None]) == [
        np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in [*texts, ""]]


def test_latin_words_need_only_the_merges():
    encoder = TextEncoder(vocabulary("word_bpe_49k.json"))
    words = "Ontéra ñulißo ÇAVÊR plain"  # made up, so no earlier text left their ids behind
    expected = [np.array(encoder.tokenizer.encode(words, add_special_tokens=False).ids, "<u4").tobytes()]
    encoder.words.tokenizer = None  # normalising and splitting again would fail
    assert encoder([words]) == expected


def test_an_encoder_is_freed_with_its_task():
    encoder = TextEncoder(vocabulary("word_bpe_49k.json"))
    encoder(["some words"])
    left = weakref.ref(encoder.words)
    del encoder
    assert left() is None  # at once, without waiting for a search for cycles


def test_packing_places_every_token_once_without_gaps(documents, word_ids, nothing):
    path = vocabulary("word_bpe_49k.json")
    rows = pack_documents(documents, path, capacity=512).collect()
    sequences = {}
    for r in rows:
        ids = word_ids[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.length, r.ids_crc32) == (512 * r.piece, len(ids), crc(ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert sum(r.length for r in rows) == sum(map(len, word_ids.values()))
    room = []  # best fit, longest first, one piece at a time
    for length in sorted((r.length for r in rows), reverse=True):
        fits = [k for k, space in enumerate(room) if space >= length]
        best = min(fits, key=room.__getitem__) if fits else len(room)
        room[best:best + 1] = [(room[best] if fits else 512) - length]
    assert len(sequences) == len(room)
    assert pack_documents(nothing, path).count() == 0


def test_plan_gives_each_piece_one_slot():
    counts = {7: 3, 5: 9, 4: 1, 3: 20, 1: 4}
    slots = [(row[0], row[1] + k) for row in plan_sequences(counts, 10).tolist() for k in range(row[2])]
    assert sorted(slots) == sorted((length, k) for length, n in counts.items() for k in range(n))


def test_token_store_round_trip(spark, documents, word_ids, nothing, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    write_tokens(documents, str(tmp_path / "store"), path)
    rows = sorted(read_tokens(spark, str(tmp_path / "store")).collect())
    before = 0
    assert [r.id for r in rows] == sorted(word_ids)
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (before, len(r.ids), crc(r.ids), word_ids[r.id])
        before += r.n_tokens
    write_tokens(nothing, str(tmp_path / "empty"), path)
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_token_store_keeps_null_ids_and_repeated_rows(spark, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    rows = [(None, "no id"), (5, "five"), (5, "five"), (None, None), (2, "two words")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "odd"), path)
    found = sorted(read_tokens(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, None, 2, 5, 5] and found[3].ids == found[4].ids
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(5)]


def test_segments_detect_damage():
    segment = pack_segment([np.arange(5000, dtype="<u4").tobytes(), b""])
    assert unpack_segment(segment) == [np.arange(5000, dtype="<u4").tobytes(), b""]
    broken = bytearray(segment)  # deliberately corrupted for the test
    broken[-900] ^= 4
    with pytest.raises(ValueError, match="checksum"):
        unpack_segment(bytes(broken))


@pytest.mark.parametrize("top", [1, 3, 700, 65536, 1 << 18])
def test_range_coder_round_trip(top):
    random = np.random.default_rng(top)
    symbols = random.integers(0, top, (9, 400))
    symbols[3] = top - 1  # always guessed right
    symbols[4, ::2] = 0
    shares = overall_shares(np.bincount(symbols.ravel(), minlength=top))
    coded = encode_blocks(symbols, shares)
    assert (decode_blocks(coded, 400, shares) == symbols).all()
    assert (decode_blocks(coded[4:5], 400, shares) == symbols[4:5]).all()  # blocks are independent


def test_segments_take_large_ids_and_use_how_often_each_occurs():
    ids = np.minimum(np.random.default_rng(5).geometric(0.02, 60_000) * 997, (1 << 20) - 1).astype("<u4")
    segment = pack_segment([ids.tobytes()])
    assert unpack_segment(segment) == [ids.tobytes()]
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(segment) / len(ids) < 1.1 * -(share * np.log2(share)).sum()
    with pytest.raises(ValueError, match="below"):
        pack_segment([np.array([1 << 20], "<u4").tobytes()])
    assert unpack_segment(pack_segment([])) == []


def test_contamination_equals_plain_search(spark, documents, texts, nothing):
    long = texts[5].split()
    items = [("a", " ".join(long[10:30]).upper()), ("b", "12, 34"), ("c", None), ("d", "..."), (None, texts[6]),
             ("a", " ".join(long[60:75])), ("e", " ".join(long[20:32]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own and item else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(item)
    for size in (1 << 19, 150):  # the second deals the benchmark into several automata
        for r in find_contamination(documents, benchmark, automaton_bytes=size).collect():
            own, hit, found = words(texts[r.doc_id]), set(), set()
            for window, owners in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= owners
            assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found)), r.doc_id
            for h in r.hits or []:
                part = (texts[r.doc_id] or "").encode()[h["start"]:h["end"]].decode()
                assert tuple(words(part)) in windows
    assert find_contamination(nothing, benchmark).count() == 0
    assert find_contamination(documents, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_number_signs_are_no_letters():
    assert letter_words("½ ² Ⅷ 12 _") == [] and letter_words("Où x² Straße") == ["où", "x²", "straße"]


def test_languages_on_held_out_texts(spark, nothing):
    endings = {"aa": "aga", "bb": "ost"}  # two made-up languages
    rows = [(k, " ".join(w + endings[lang] for w in sentence(k, 40).split()), lang)
            for k, lang in enumerate(["aa", "bb"] * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(frame.where("doc_id < 40"))
    odd = spark.createDataFrame([(90, None), (91, "12 ?!"), (92, "qqqost")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(frame.select("doc_id", "text").union(odd), model).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert [got[k].lang_pred for k in (90, 91, 92)] == ["und", "und", "bb"]
    assert identify_languages(nothing, train_languages(frame.where("false"))).count() == 0


def test_quality_on_held_out_texts(spark, documents, nothing):
    rows = [(k, sentence(k, 300) if k % 3 else sentence(k, 300).replace(" ", "!! ").upper()) for k in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)] + [(70, None)], "doc_id long, quality int")
    scored = score_quality(frame, train_quality(frame, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored)
    again = score_quality(documents, train_quality(frame, labels))
    assert again.columns == [*documents.columns, "score", "predicted"]
    assert again.where("score between 0 and 1").count() == documents.count()
    assert score_quality(nothing, train_quality(nothing, labels)).count() == 0


def test_quality_learns_from_every_passage_of_long_texts(spark):
    # Made-up texts of 40 passages; one shouted passage, the fifth, makes a text bad.
    texts = [sentence(k, 8000)[:40_000] for k in range(60)]
    rows = [(k, t if k % 2 else t[:4000] + "BUY NOW!! " * 100 + t[5000:]) for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    scored = score_quality(frame, train_quality(frame, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)
    few = train_quality(frame, labels, max_passages=800)  # half of the documents, each of them whole
    assert all(r.predicted == r.doc_id % 2 for r in score_quality(frame, few).collect())


def test_archive_audit_finds_damaged_records(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", "<p>\r\n\r\n" + sentence(k, 30)) for k in range(300)]
                                  + [(400, None, None), (401, "", "é"), (None, "", "")],
                                  "page_id long, url string, html string")
    records = warc_records(pages)
    index = archive_index(records)
    for name in ("one", "two", "bad"):
        write_archive(records, str(tmp_path / name))
    assert damaged_records(spark, str(tmp_path / "one"), str(tmp_path / "two"), index).count() == 0
    stored, = (tmp_path / "bad").glob("file=*/part-*")
    places = {r.record: (r.start, r.end) for r in index.collect()}
    content = bytearray(stored.read_bytes())
    assert len(content) == max(end for _, end in places.values())
    whole = gzip.decompress(content)  # any gzip reader takes the file
    assert whole.count(b"WARC/1.1\r\n") == 303 and whole.endswith("\r\n\r\né\r\n\r\n".encode())
    # Damage made up for the test: one stored byte flipped at the start, inside and at the end of a record.
    for at in (places[5][0], sum(places[77]) // 2, places[299][1] - 1):
        content[at] ^= 16
    (tmp_path / "flipped" / stored.parent.name).mkdir(parents=True)
    (tmp_path / "flipped" / stored.parent.name / "part-0").write_bytes(content)
    found = damaged_records(spark, str(tmp_path / "one"), str(tmp_path / "flipped"), index).collect()
    assert sorted(r.record for r in found) == [5, 77, 299]


def test_empty_archive_has_no_damage(spark, tmp_path):
    records = warc_records(spark.createDataFrame([], "page_id long, url string, html string"))
    for name in ("one", "two"):
        write_archive(records, str(tmp_path / name))
    found = damaged_records(spark, str(tmp_path / "one"), str(tmp_path / "two"), archive_index(records))
    assert found.columns == ["file", "at", "record", "start", "end"] and found.count() == 0


def test_records_carry_a_date(spark):
    pages = spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string")
    value = warc_records(pages, created=datetime(2026, 3, 4, 5, 6, 7)).first().value
    assert b"\r\nWARC-Date: 2026-03-04T05:06:07Z\r\n" in gzip.decompress(value)


def test_records_of_any_size_end_with_a_zero_byte():
    for size in (0, 5, 1 << 24, (1 << 24) + 5):
        member = gzip_member(bytes(size))
        assert member[-1] == 0 and gzip.decompress(member) == bytes(size)
