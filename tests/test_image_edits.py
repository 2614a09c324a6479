"""Image edits and face boxes against loops over single pixels."""

import math

import numpy as np
import pytest

from cairn.operators.image_edits import basic_edits, edited, usable_images
from cairn.plans.images import face_inference_job, image_edit_job


def image(i, h, w, c):
    return i, h, w, c, np.random.default_rng(i).integers(0, 256, h * w * c, dtype=np.uint8).tobytes()


GOOD = [image(1, 9, 11, 3), image(2, 1, 1, 1), image(3, 1, 7, 3), image(4, 13, 2, 1), image(5, 64, 33, 3)]
BAD = {6: (6, 3, 3, 3, b"\0" * 5), 7: (7, 3, 3, 3, None), 8: (8, 0, 3, 3, b""), 9: (9, None, 3, 3, b"abc")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("images"))
    rows = [(*r[:1], None, None, None, *r[1:]) for r in [*GOOD, *BAD.values()]]
    spark.createDataFrame(rows, "image_id long, subject string, classname string, img string, height int, width int, "
                                "channels int, data binary").write.parquet(f"{path}/images.parquet")
    return path


def linear(px, y, x):
    h, w = px.shape[:2]
    y, x = min(max(y, 0), h - 1), min(max(x, 0), w - 1)
    a, b = math.floor(y), math.floor(x)
    c, d = min(a + 1, h - 1), min(b + 1, w - 1)
    return ((1 - y + a) * ((1 - x + b) * px[a, b] + (x - b) * px[a, d])
            + (y - a) * ((1 - x + b) * px[c, b] + (x - b) * px[c, d]))


def covered(px, top, bottom, left, right):
    total = 0.0
    for y in range(math.floor(top), min(math.ceil(bottom - 1e-9), px.shape[0])):
        for x in range(math.floor(left), min(math.ceil(right - 1e-9), px.shape[1])):
            total = total + px[y, x] * (min(bottom, y + 1) - max(top, y)) * (min(right, x + 1) - max(left, x))
    return total / ((bottom - top) * (right - left))


def expected(h, w, c, data):
    px = np.frombuffer(data, np.uint8).reshape(h, w, c).astype(float)
    part = px[math.floor(h / 4):math.ceil(3 * h / 4), math.floor(w / 4):math.ceil(3 * w / 4)]
    ph, pw = part.shape[:2]
    high = max(100 * ph // pw, 1)
    masked = px.copy()
    for y in range(h):
        for x in range(w):
            if y in (2, 3) and x in (2, 3):
                masked[y, x] = 200
    return {"crop": part, "flip_horizontal": px[:, ::-1], "flip_vertical": px[::-1], "flip_both": px[::-1, ::-1],
            "mask": masked,
            "double": np.array([[linear(part, (y + 0.5) / 2 - 0.5, (x + 0.5) / 2 - 0.5) for x in range(2 * pw)]
                                for y in range(2 * ph)]),
            "fit": np.array([[covered(part, y * ph / high, (y + 1) * ph / high, x * pw / 100, (x + 1) * pw / 100)
                              for x in range(100)] for y in range(high)])}


def test_edits_equal_pixel_loops(spark, folder):
    got = {(r.image_id, r.variant): r for r in image_edit_job(spark, folder).collect()}
    assert len(got) == 7 * len(GOOD)
    for i, h, w, c, data in GOOD:
        for variant, want in expected(h, w, c, data).items():
            r = got[i, variant]
            px = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.channels)
            assert px.shape == want.shape
            assert np.abs(px - want).max() <= (1 if variant in ("double", "fit") else 0), (i, variant)


def test_regions_and_sizes_are_arguments(spark, folder):
    usable, skipped = usable_images(spark.read.parquet(f"{folder}/images.parquet"))
    assert {r.image_id: r.reason for r in skipped.collect()} == {6: "corrupt", 7: "missing", 8: "empty", 9: "corrupt"}
    edits = basic_edits(start=0.0, end=1.0, factor=3, width=20, masked=((0, 1), (0, 2)), value=7)
    got = {r.variant: r for r in edited(usable.where("image_id = 1"), edits).collect()}
    assert (got["double"].height, got["double"].width) == (27, 33) and (got["fit"].height, got["fit"].width) == (16, 20)
    assert got["mask"].data[:6] == bytes([7] * 6) and got["mask"].data[6:] == GOOD[0][4][6:]


def test_callers_network_sees_prepared_pixels(spark, folder):
    """A made-up network whose boxes hold the mirrored image's corner values."""
    def load():
        def network(batch):
            assert batch.shape[1:] == (300, 300, 3)
            return [np.array([[0.7, 0, 0, 1, 1], [0.9, 0.1, 0.2, 0.55, 1.0], [(b[299, 0, 2] + 123) / 255, 0, 0, 1, 1]])
                    if b[0, 0, 0] > -90 else np.zeros((0, 5)) for b in batch]
        return network

    rows = {(r.image_id, r.box_index): r for r in face_inference_job(spark, folder, load).collect()}
    for i, h, w, c, data in GOOD:
        flipped = np.frombuffer(data, np.uint8).reshape(h, w, c)[:, ::-1]
        sure = flipped[h - 1, 0, 0] / 255  # red stands last after the change of order
        seen = flipped[0, 0, c - 1] - 104.0 > -90
        assert ((i, 1) in rows) == seen and (i, 0) not in rows and ((i, 2) in rows) == (seen and sure > 0.7)
        if seen:
            r = rows[i, 1]
            assert (r.x_min, r.y_min, r.x_max, r.y_max) == (int(0.1 * w), int(0.2 * h), int(0.55 * w), h)
