"""Edits of whole images before labelling or modelling: crop, resample, flip and mask.

An edit is a function from pixels (rows, columns, channels) to pixels. Images are edited
in the task that reads them, so their bytes never cross a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Edit = Callable[[np.ndarray], np.ndarray]
EDITED = "image_id long, variant string, height int, width int, channels int, data binary"
IMAGES_AT_ONCE = 64


def crop(px: np.ndarray, start: float = 0.25, end: float = 0.75) -> np.ndarray:
    """The region between two shares of the height and of the width; partly covered pixels stay."""
    h, w = px.shape[:2]
    return px[floor(start * h):ceil(end * h), floor(start * w):ceil(end * w)]


def _linear_weights(new: int, old: int) -> np.ndarray:
    """Weights (new by old) of linear interpolation between pixel centres, edge pixels continuing outwards."""
    at = np.clip((np.arange(new) + 0.5) * old / new - 0.5, 0, old - 1)
    low = np.floor(at).astype(int)
    weights = np.zeros((new, old))
    weights[np.arange(new), low] = 1 - (at - low)
    weights[np.arange(new), np.minimum(low + 1, old - 1)] += at - low
    return weights


def _area_weights(new: int, old: int) -> np.ndarray:
    """Weights (new by old) of the mean over the stretch that each new pixel covers."""
    edges = np.arange(new + 1) * old / new
    pixel = np.arange(old)
    covered = np.minimum(edges[1:, None], pixel + 1) - np.maximum(edges[:-1, None], pixel)
    return np.maximum(covered, 0) * new / old


def _resampled(px: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    mixed = np.tensordot(rows, np.tensordot(columns, px.astype(float), (1, 1)), (1, 1))
    return np.clip(np.rint(mixed), 0, 255).astype(np.uint8)


def enlarge(px: np.ndarray, factor: int = 2) -> np.ndarray:
    """``factor`` times the height and width, interpolated linearly."""
    h, w = px.shape[:2]
    return _resampled(px, _linear_weights(factor * h, h), _linear_weights(factor * w, w))


def fit_width(px: np.ndarray, width: int = 100) -> np.ndarray:
    """The given width at the same aspect (at least one row), each pixel the mean of the area it covers."""
    h, w = px.shape[:2]
    return _resampled(px, _area_weights(max(width * h // w, 1), h), _area_weights(width, w))


def flip(px: np.ndarray, rows: bool = False, columns: bool = False) -> np.ndarray:
    """Mirrored top-bottom (``rows``), left-right (``columns``) or both."""
    return px[::-1 if rows else 1, ::-1 if columns else 1]


def mask(px: np.ndarray, rows: tuple[int, int] = (2, 4), columns: tuple[int, int] = (2, 4), value: int = 200) -> np.ndarray:
    """All channels set to ``value`` in a box; its ends are left out."""
    out = px.copy()
    out[slice(*rows), slice(*columns)] = value
    return out


def basic_edits(start: float = 0.25, end: float = 0.75, factor: int = 2, width: int = 100,
                masked: tuple[tuple[int, int], tuple[int, int]] = ((2, 4), (2, 4)), value: int = 200) -> dict[str, Edit]:
    """The middle region as it is, enlarged and at a fixed width; the whole image in three flips and with a masked box."""
    region = partial(crop, start=start, end=end)
    return {"crop": region, "double": lambda px: enlarge(region(px), factor),
            "fit": lambda px: fit_width(region(px), width), "flip_horizontal": partial(flip, columns=True),
            "flip_vertical": partial(flip, rows=True), "flip_both": partial(flip, rows=True, columns=True),
            "mask": partial(mask, rows=masked[0], columns=masked[1], value=value)}


def usable_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(images with at least one pixel and all their bytes, the others' ids with the reason)."""
    size = F.col("height") * F.col("width") * F.col("channels")
    reason = (F.when(F.col("data").isNull(), "missing").when(~F.length("data").eqNullSafe(size), "corrupt")
              .when(F.length("data") == 0, "empty"))
    return images.where(reason.isNull()), images.select("image_id", reason.alias("reason")).where("reason is not null")


def pixels(image) -> np.ndarray:
    return np.frombuffer(image.data, np.uint8).reshape(int(image.height), int(image.width), int(image.channels))


def edited(images: DataFrame, edits: dict[str, Edit]) -> DataFrame:
    """One row per usable image and edit, in the channels of the image."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in EDITED.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), IMAGES_AT_ONCE):
                rows = []
                for image in batch.iloc[start:start + IMAGES_AT_ONCE].itertuples(index=False):
                    for name, edit in edits.items():
                        px = edit(pixels(image))
                        rows.append((image.image_id, name, *px.shape, px.tobytes()))
                yield pd.DataFrame(rows, columns=names)
    return images.select("image_id", "height", "width", "channels", "data").mapInPandas(run, EDITED)
