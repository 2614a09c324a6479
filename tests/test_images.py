"""Pixel kernels against per-pixel loops on small images built here (grey, near-grey, 1×1, checkerboard)."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cairn.operators import images as im
from cairn.plans import images as I
from cairn.plans.images import image_profile, prepare_images


def _row(i, px, classname="c1"):
    h, w = px.shape[:2]
    c = 1 if px.ndim == 2 else px.shape[2]
    return (i, classname, h, w, c, bytes(px.astype(np.uint8).ravel()))


def fixture_images():
    rng = np.random.default_rng(0)
    checker = (np.indices((6, 7)).sum(0) % 2 * 255).astype(np.uint8)
    near_grey = np.full((3, 3, 3), 5, np.uint8)
    near_grey[1, 1] = (5, 5, 9)
    return [
        _row(1, rng.integers(0, 256, (9, 11, 3))),
        _row(2, np.repeat(checker[:, :, None], 3, axis=2)),
        _row(3, near_grey),
        _row(4, np.array([[[7, 7, 7]]])),
        _row(5, rng.integers(0, 256, (5, 4))),
        _row(6, np.full((4, 4, 3), 200)),
        _row(7, rng.integers(0, 256, (1, 8, 3))),
        (8, "c2", 3, 3, 3, b"\x00" * 5),
        (9, None, 3, 3, 3, None),
    ]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(fixture_images(),
                                 "image_id long, classname string, height int, width int, channels int, data binary")


def _px(rec):
    return im.rgb(rec[5], rec[2], rec[3], rec[4])


def brute_reflect(n, i):
    if n == 1:
        return 0
    while i < 0 or i > n - 1:
        i = -i if i < 0 else 2 * (n - 1) - i
    return i


def brute_correlate(g, k):
    h, w = g.shape
    r = k.shape[0] // 2
    out = np.zeros_like(g, dtype=float)
    for y in range(h):
        for x in range(w):
            out[y, x] = sum(k[dy + r, dx + r] * g[brute_reflect(h, y + dy), brute_reflect(w, x + dx)]
                            for dy in range(-r, r + 1) for dx in range(-r, r + 1))
    return out


def test_profile_status_and_sums(spark, frame):
    names = spark.createDataFrame([("c1", "one")], "code string, name string")
    got = {r.image_id: r for r in image_profile(frame, names).collect()}
    assert got[8].status == "corrupt" and got[8].r_sum is None
    assert got[9].status == "missing"
    for rec in fixture_images()[:7]:
        px = _px(rec).astype(int)
        r = got[rec[0]]
        assert (r.r_sum, r.g_sum, r.b_sum) == tuple(int(v) for v in px.reshape(-1, 3).sum(0))
        grey = rec[4] == 1 or all(p[0] == p[1] == p[2] for p in px.reshape(-1, 3))
        assert r.is_grey == grey
        assert r.class_name == "one"
    assert got[3].is_grey is False
    assert got[6].dominant is None


def test_histograms_colour_edges(spark, frame):
    readable = frame.where("data is not null and length(data) = height * width * channels")
    hist = {}
    for r in im.channel_histograms(readable).collect():
        hist[(r.image_id, r.channel, r.bin)] = r.n
    colour = {r.image_id: r for r in readable.select("image_id", im.colour_features().alias("c")).select("image_id", "c.*").collect()}
    edges = {r.image_id: r for r in readable.select("image_id", im.edge_features().alias("e")).select("image_id", "e.*").collect()}
    for rec in fixture_images()[:7]:
        px = _px(rec).astype(int)
        i = rec[0]
        for ci, ch in enumerate("rgb"):
            v = px[:, :, ci].ravel()
            lo, hi = v.min(), v.max()
            want = {}
            for x in v:
                b = 0 if hi == lo else min(math.floor((x - lo) * 255 / (hi - lo)), 254)
                want[b] = want.get(b, 0) + 1
            assert {k[2]: n for k, n in hist.items() if k[:2] == (i, ch)} == want
        g = 0.299 * px[:, :, 0] + 0.587 * px[:, :, 1] + 0.114 * px[:, :, 2]
        hues, sats, vals = [], [], []
        for r_, g_, b_ in px.reshape(-1, 3):
            mx, mn = max(r_, g_, b_), min(r_, g_, b_)
            vals.append(mx / 255)
            sats.append(0 if mx == 0 else (mx - mn) / mx)
            if mx == mn:
                hues.append(0.0)
            elif mx == r_:
                hues.append(((g_ - b_) / (mx - mn) / 6) % 1)
            elif mx == g_:
                hues.append(((b_ - r_) / (mx - mn) + 2) / 6)
            else:
                hues.append(((r_ - g_) / (mx - mn) + 4) / 6)
        c = colour[i]
        assert c.grey_mean == pytest.approx(g.mean()) and c.hue_mean == pytest.approx(np.mean(hues))
        assert c.saturation_mean == pytest.approx(np.mean(sats)) and c.value_mean == pytest.approx(np.mean(vals))
        kx = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]], float)
        gx, gy = brute_correlate(g, kx), brute_correlate(g, kx.T)
        mag = np.sqrt(gx ** 2 + gy ** 2)
        assert edges[i].edge_mean == pytest.approx(mag.mean(), abs=1e-9)
        assert edges[i].edge_max == pytest.approx(mag.max(), abs=1e-9)
    assert edges[6].edge_max == 0


def test_prepared_and_blurred_pixels(spark, frame):
    prepared, skipped = prepare_images(frame)
    got = {r.image_id: r for r in prepared.collect()}
    assert {r.image_id: r.reason for r in skipped.collect()} == {8: "corrupt", 9: "missing"}
    for rec in fixture_images()[:7]:
        px = _px(rec)
        h, w = px.shape[:2]
        out = np.frombuffer(got[rec[0]].data, np.uint8).reshape(224, 224, 3)
        for i, j in [(0, 0), (223, 223), (100, 7), (57, 200)]:
            assert tuple(out[i, j]) == tuple(px[i * h // 224, (223 - j) * w // 224])
    for rec in fixture_images()[:7]:
        h, w, c = rec[2], rec[3], rec[4]
        a = np.frombuffer(rec[5], np.uint8).reshape(h, w, c)[:, ::-1, :].astype(int)
        out = np.frombuffer(im.blurred_of(rec[5], h, w, c), np.uint8).reshape(h, w, c)
        for y in range(h):
            for x in range(w):
                for ch in range(c):
                    s = sum(a[brute_reflect(h, y + dy), brute_reflect(w, x + dx), ch]
                            for dy in range(-6, 7) for dx in range(-6, 7))
                    assert out[y, x, ch] == round(s / 169)


def test_prepared_images_are_written_in_small_groups(spark, tmp_path):
    grey = spark.range(300).selectExpr("id as image_id", "1 as height", "1 as width", "1 as channels",
                                       "cast('a' as binary) as data")
    grey.coalesce(1).write.parquet(str(tmp_path / "images.parquet"))
    job = I.image_preparation_job(spark, str(tmp_path))
    assert job.count() == 300
    for path in job.inputFiles():
        file = pq.ParquetFile(path.removeprefix("file://")).metadata
        assert max(file.row_group(i).num_rows for i in range(file.num_row_groups)) <= im.IMAGES_AT_ONCE


def test_images_are_taken_few_at_once():
    whole = pd.DataFrame({"image_id": range(150)})
    assert [len(b) for b in im._few_at_once(iter([whole]))] == [64, 64, 22]


def test_corners_are_separated_peaks(spark, frame):
    readable = frame.where("data is not null and length(data) = height * width * channels")
    rows = im.corner_table(readable).collect()
    by = {}
    for r in rows:
        by.setdefault(r.image_id, []).append(r)
    for i, cs in by.items():
        cs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in cs] == list(range(1, len(cs) + 1)) and len(cs) <= 50
        assert all(a.response >= b.response for a, b in zip(cs, cs[1:]))
        for a in cs:
            for b in cs:
                if a is not b:
                    assert (a.y - b.y) ** 2 + (a.x - b.x) ** 2 >= 400


def test_grey_share_on_data(spark, sf_dir):
    rows = I.grayscale_share(spark, sf_dir).collect()
    assert all(0 <= r.share <= 1 and r.n_grey <= r.n_images for r in rows)


def test_batch_inference_applies_the_given_model(spark, sf_dir):
    def brightest_cell():
        return lambda x: x.reshape(len(x), 16, 3).mean(axis=2)

    readable = I._readable(spark, sf_dir).select("image_id", im.pooled_features().alias("x")).collect()
    want = {r.image_id: np.array(r.x).reshape(16, 3).mean(axis=1) for r in readable}
    got = I.batch_inference(spark, sf_dir, brightest_cell).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert r.score == pytest.approx(want[r.image_id].max())
        assert want[r.image_id][r.predicted_class] == pytest.approx(r.score)


def test_softmax_head_scores_every_labelled_image(spark, sf_dir):
    labelled = {r.image_id: r.classname for r in I._readable(spark, sf_dir).where("classname rlike '^c[0-9]$'")
                .select("image_id", "classname").collect()}
    rows = I.softmax_head(spark, sf_dir).collect()
    assert sorted(r.image_id for r in rows) == sorted(labelled)
    assert {r.role for r in rows} == {"train", "test"}
    assert all(0.1 <= r.probability <= 1 for r in rows)
    train = [r for r in rows if r.role == "train"]
    most_common = max(map(list(labelled.values()).count, set(labelled.values()))) / len(labelled)
    assert sum(r.predicted == labelled[r.image_id] for r in train) / len(train) > most_common
