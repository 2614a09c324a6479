"""Image table jobs: per-image pixel kernels run inside tasks, rollups in Spark.

An image row holds ``height``, ``width``, ``channels`` and row-major ``data``
bytes (RGB, or one grey byte per pixel). Pixel work is local to one image, so
it runs as Arrow-batched pandas UDFs with numpy where the row already lives:
pixels never cross a shuffle. Everything above one image (class shares,
counts, joins to names) is ordinary Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.draws import uniform

IMAGES_AT_ONCE = 64
GREY_WEIGHTS = (0.299, 0.587, 0.114)
SOBEL_X = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]], dtype=float)


def status(data: Column, height: Column, width: Column, channels: Column) -> Column:
    """'missing' without bytes, 'corrupt' when the length is not height·width·channels, else 'ok'."""
    return (F.when(data.isNull(), "missing")
            .when(F.length(data) != height * width * channels, "corrupt").otherwise("ok"))


def rgb(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    """(h, w, 3) uint8 pixels; a one-channel image is copied into three equal channels."""
    a = np.frombuffer(data, dtype=np.uint8)
    if c == 1:
        return np.repeat(a.reshape(h, w, 1), 3, axis=2)
    return a.reshape(h, w, c)[:, :, :3]


def readable(data, h, w, c) -> bool:
    """True when the bytes are present and match height·width·channels."""
    return data is not None and not pd.isna([h, w, c]).any() and len(data) == int(h) * int(w) * int(c)


def grey(px: np.ndarray) -> np.ndarray:
    """Unrounded luma 0.299R + 0.587G + 0.114B."""
    p = px.astype(float)
    return GREY_WEIGHTS[0] * p[:, :, 0] + GREY_WEIGHTS[1] * p[:, :, 1] + GREY_WEIGHTS[2] * p[:, :, 2]


def correlate_reflect(img: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """2-D correlation with borders reflected without repeating the edge pixel."""
    kh, kw = kernel.shape
    padded = np.pad(img, ((kh // 2, kh // 2), (kw // 2, kw // 2)), mode="reflect")
    out = np.zeros(img.shape, dtype=float)
    for dy in range(kh):
        for dx in range(kw):
            if kernel[dy, dx] != 0:
                out += kernel[dy, dx] * padded[dy:dy + img.shape[0], dx:dx + img.shape[1]]
    return out


def sobel(g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return correlate_reflect(g, SOBEL_X), correlate_reflect(g, SOBEL_X.T)


def box_sum_reflect(img: np.ndarray, size: int) -> np.ndarray:
    """Sum over a size × size window, borders reflected (repeatedly for small images)."""
    half = size // 2
    padded = np.pad(img.astype(np.int64), ((half, half), (half, half)), mode="reflect")
    c = padded.cumsum(0).cumsum(1)
    c = np.pad(c, ((1, 0), (1, 0)))
    h, w = img.shape
    return c[size:size + h, size:size + w] - c[0:h, size:size + w] - c[size:size + h, 0:w] + c[0:h, 0:w]


# ---- per-image kernels --------------------------------------------------------------------

def profile_of(px: np.ndarray, channels: int) -> tuple:
    s = px.reshape(-1, 3).astype(np.int64).sum(axis=0)
    is_grey = channels == 1 or bool(np.all((px[:, :, 0] == px[:, :, 1]) & (px[:, :, 1] == px[:, :, 2])))
    return is_grey, int(s[0]), int(s[1]), int(s[2])


def colour_of(px: np.ndarray) -> tuple:
    p = px.astype(float)
    r, g, b = p[:, :, 0], p[:, :, 1], p[:, :, 2]
    mx, mn = p.max(axis=2), p.min(axis=2)
    spread = mx - mn
    with np.errstate(divide="ignore", invalid="ignore"):
        sat = np.where(mx == 0, 0.0, spread / np.where(mx == 0, 1, mx))
        safe = np.where(spread == 0, 1, spread)
        hue = np.where(mx == r, np.mod((g - b) / safe / 6.0, 1.0),
                       np.where(mx == g, ((b - r) / safe + 2) / 6.0, ((r - g) / safe + 4) / 6.0))
        hue = np.where(spread == 0, 0.0, hue)
    return float(grey(px).mean()), float(hue.mean()), float(sat.mean()), float((mx / 255.0).mean())


def edges_of(px: np.ndarray) -> tuple:
    gx, gy = sobel(grey(px))
    mag = np.sqrt(gx * gx + gy * gy)
    return float(mag.mean()), float(mag.max())


def corners_of(px: np.ndarray, max_corners: int = 50, quality: float = 0.02, min_distance: float = 20.0):
    """Greedy strongest corners by the smaller eigenvalue of the 3 × 3 structure tensor."""
    gx, gy = sobel(grey(px))
    ones = np.ones((3, 3))
    a = correlate_reflect(gx * gx, ones)
    b = correlate_reflect(gx * gy, ones)
    c = correlate_reflect(gy * gy, ones)
    resp = (a + c) / 2.0 - np.sqrt(((a - c) / 2.0) ** 2 + b * b)
    h, w = resp.shape
    top = resp.max() if resp.size else 0.0
    padded = np.pad(resp, 1, mode="constant", constant_values=-np.inf)
    neighbour_max = np.full(resp.shape, -np.inf)
    for dy in range(3):
        for dx in range(3):
            if dy == 1 and dx == 1:
                continue
            neighbour_max = np.maximum(neighbour_max, padded[dy:dy + h, dx:dx + w])
    cand = (resp > 0) & (resp >= quality * top) & (neighbour_max <= resp)
    ys, xs = np.nonzero(cand)
    order = np.lexsort((xs, ys, -resp[ys, xs]))
    taken: list[tuple[int, int, float]] = []
    for k in order:
        y, x = int(ys[k]), int(xs[k])
        if all((y - ty) ** 2 + (x - tx) ** 2 >= min_distance ** 2 for ty, tx, _ in taken):
            taken.append((y, x, float(resp[y, x])))
            if len(taken) == max_corners:
                break
    return taken


def histograms_of(px: np.ndarray, bins: int = 255):
    out = []
    for ci, name in enumerate("rgb"):
        v = px[:, :, ci].astype(np.int64).ravel()
        lo, hi = int(v.min()), int(v.max())
        b = np.zeros_like(v) if hi == lo else np.minimum((v - lo) * bins // (hi - lo), bins - 1)
        ids, counts = np.unique(b, return_counts=True)
        out += [(name, int(i), int(n)) for i, n in zip(ids, counts)]
    return out


def prepared_of(px: np.ndarray, size: int = 224) -> bytes:
    """Nearest-neighbour resize to size × size, then a left-right flip, as RGB bytes."""
    h, w = px.shape[:2]
    rows = (np.arange(size) * h) // size
    cols = ((size - 1 - np.arange(size)) * w) // size
    return np.ascontiguousarray(px[rows][:, cols]).tobytes()


def blurred_of(data: bytes, h: int, w: int, c: int, size: int = 13) -> bytes:
    """Mirror left to right, then a size × size box mean per channel, rounded half to even."""
    a = np.frombuffer(data, dtype=np.uint8).reshape(h, w, c)[:, ::-1, :]
    out = np.empty_like(a)
    for ci in range(c):
        s = box_sum_reflect(a[:, :, ci], size)
        out[:, :, ci] = np.rint(s / float(size * size)).astype(np.uint8)
    return out.tobytes()


def pooled_of(px: np.ndarray, grid: int = 4) -> list[float]:
    """Mean of each channel / 255 over each cell of a grid × grid partition (empty cells give 0)."""
    h, w = px.shape[:2]
    cy = (np.arange(h) * grid) // h
    cx = (np.arange(w) * grid) // w
    feats = []
    p = px.astype(float) / 255.0
    for gy in range(grid):
        for gx in range(grid):
            cell = p[cy == gy][:, cx == gx]
            for ci in range(3):
                feats.append(float(cell[:, :, ci].mean()) if cell.size else 0.0)
    return feats


# ---- Spark wrappers -----------------------------------------------------------------------

def _pixel_udf(kernel, return_type):
    """A pandas UDF over (data, height, width, channels) calling ``kernel(px, channels)`` per image."""
    empty = tuple(None for _ in return_type.fields) if isinstance(return_type, T.StructType) else None

    def results(data, h, w, c):
        return [kernel(rgb(d, int(hh), int(ww), int(cc)), int(cc)) if readable(d, hh, ww, cc) else empty
                for d, hh, ww, cc in zip(data, h, w, c)]

    if isinstance(return_type, T.StructType):
        names = [f.name for f in return_type.fields]

        def run_struct(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(results(data, h, w, c), columns=names)

        return F.pandas_udf(run_struct, returnType=return_type)

    def run(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(results(data, h, w, c))

    return F.pandas_udf(run, returnType=return_type)


def _apply(kernel, return_type):
    udf = _pixel_udf(kernel, return_type)
    return lambda: udf(F.col("data"), F.col("height"), F.col("width"), F.col("channels"))


PROFILE_TYPE = T.StructType([T.StructField("is_grey", T.BooleanType()), T.StructField("r_sum", T.LongType()),
                             T.StructField("g_sum", T.LongType()), T.StructField("b_sum", T.LongType())])
COLOUR_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in
                            ("grey_mean", "hue_mean", "saturation_mean", "value_mean")])
EDGE_TYPE = T.StructType([T.StructField("edge_mean", T.DoubleType()), T.StructField("edge_max", T.DoubleType())])

pixel_profile = _apply(profile_of, PROFILE_TYPE)
colour_features = _apply(lambda px, c: colour_of(px), COLOUR_TYPE)
edge_features = _apply(lambda px, c: edges_of(px), EDGE_TYPE)
pooled_features = _apply(lambda px, c: pooled_of(px), T.ArrayType(T.DoubleType()))


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same images, few at a time: results can be far larger than the images they are made from."""
    for batch in batches:
        for start in range(0, len(batch), IMAGES_AT_ONCE):
            yield batch.iloc[start:start + IMAGES_AT_ONCE]


def prepared(images: DataFrame, size: int = 224) -> DataFrame:
    """Every image resized to size × size, flipped and in three channels (see ``prepared_of``)."""
    def run(batches):
        for b in _few_at_once(batches):
            data = [prepared_of(rgb(d, int(h), int(w), int(c)), size) if readable(d, h, w, c) else None
                    for d, h, w, c in zip(b["data"], b["height"], b["width"], b["channels"])]
            yield pd.DataFrame({"image_id": b["image_id"].to_numpy(), "height": size, "width": size, "channels": 3,
                                "data": pd.Series(data, dtype=object)})

    return images.select("image_id", "data", "height", "width", "channels").mapInPandas(
        run, "image_id long, height int, width int, channels int, data binary")


def _exploding(df: DataFrame, kernel, out_schema: T.StructType, keep=("image_id",)) -> DataFrame:
    """mapInPandas: each readable image gives any number of rows (kept columns + kernel rows)."""
    keep = list(keep)

    def run(batches):
        for b in _few_at_once(batches):
            rows = []
            for rec in b.itertuples(index=False):
                px = rgb(rec.data, int(rec.height), int(rec.width), int(rec.channels))
                base = tuple(getattr(rec, k) for k in keep)
                rows += [base + tuple(r) for r in kernel(px)]
            yield pd.DataFrame(rows, columns=out_schema.names)

    return df.select(*keep, "data", "height", "width", "channels").mapInPandas(run, out_schema)


def channel_histograms(readable: DataFrame, bins: int = 255) -> DataFrame:
    schema = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("channel", T.StringType()),
                           T.StructField("bin", T.IntegerType()), T.StructField("n", T.LongType())])
    return _exploding(readable, lambda px: histograms_of(px, bins), schema)


def corner_table(readable: DataFrame, max_corners: int = 50, quality: float = 0.02, min_distance: float = 20.0) -> DataFrame:
    schema = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("y", T.IntegerType()), T.StructField("x", T.IntegerType()),
                           T.StructField("response", T.DoubleType())])

    def kernel(px):
        return [(i + 1, y, x, r) for i, (y, x, r) in enumerate(corners_of(px, max_corners, quality, min_distance))]

    return _exploding(readable, kernel, schema)


def blur_frames(frames: DataFrame, size: int = 13) -> DataFrame:
    """Mirror and box-blur each frame (works on batch and streaming frames)."""
    def run(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series([blurred_of(d, int(hh), int(ww), int(cc), size) for d, hh, ww, cc in zip(data, h, w, c)])

    udf = F.pandas_udf(run, returnType=T.BinaryType())
    return frames.select("image_id", "height", "width", "channels",
                         udf(F.col("data"), F.col("height"), F.col("width"), F.col("channels")).alias("data"))


# ---- augmentation ------------------------------------------------------------------------

def augment_of(px: np.ndarray, u: list[float], rotation=20.0, zoom=0.1, brightness=(0.6, 1.4),
               channel_shift=0.7, shift=0.15, shear=0.15) -> bytes:
    """One random affine variant with nearest fill; ``u`` holds the variant's uniform draws."""
    h, w = px.shape[:2]
    theta = np.deg2rad((2 * u[0] - 1) * rotation)
    zx, zy = 1 + (2 * u[1] - 1) * zoom, 1 + (2 * u[2] - 1) * zoom
    sh = np.deg2rad((2 * u[3] - 1) * shear * 180 / np.pi) if shear else 0.0
    tx, ty = (2 * u[4] - 1) * shift * w, (2 * u[5] - 1) * shift * h
    flip = u[6] < 0.5
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    rot = np.array([[np.cos(theta), -np.sin(theta)], [np.sin(theta), np.cos(theta)]])
    shr = np.array([[1, -np.sin(sh)], [0, np.cos(sh)]])
    zm = np.array([[zy, 0], [0, zx]])
    m = rot @ shr @ zm
    yy, xx = np.mgrid[0:h, 0:w].astype(float)
    src = np.einsum("ij,jhw->ihw", m, np.stack([yy - cy, xx - cx])) + np.array([cy + ty, cx + tx])[:, None, None]
    sy = np.clip(np.rint(src[0]), 0, h - 1).astype(int)
    sx = np.clip(np.rint(src[1]), 0, w - 1).astype(int)
    out = px[sy, sx].astype(float)
    if flip:
        out = out[:, ::-1]
    out = out * (brightness[0] + u[7] * (brightness[1] - brightness[0]))
    out = out + (2 * np.array(u[8:11]) - 1) * channel_shift * 255 * 0.01
    return np.clip(np.rint(out), 0, 255).astype(np.uint8).tobytes()


def augment(readable: DataFrame, variants: int = 4, seed: int = 7) -> DataFrame:
    """``variants`` seeded random variants of each readable image (parameters drawn per image and variant)."""
    draws = F.array(*[uniform(seed, "image_id", "variant", F.lit(k)) for k in range(11)])

    def run(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series, u: pd.Series) -> pd.Series:
        return pd.Series([augment_of(rgb(d, int(hh), int(ww), int(cc)), list(uu))
                          for d, hh, ww, cc, uu in zip(data, h, w, c, u)])

    udf = F.pandas_udf(run, returnType=T.BinaryType())
    staged = readable.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(variants))))
    return staged.select("image_id", "variant", "height", "width", F.lit(3).alias("channels"),
                         udf(F.col("data"), F.col("height"), F.col("width"), F.col("channels"), draws).alias("data"))
