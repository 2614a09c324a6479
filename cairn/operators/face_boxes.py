"""Boxes that a caller's detection network finds in the pixels of every image."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cairn.operators.image_edits import pixels

# Mean blue, green and red that detection networks of this kind were trained with.
CHANNEL_MEANS = (104.0, 117.0, 123.0)
BOXES = "image_id long, box_index int, confidence double, x_min int, y_min int, x_max int, y_max int"
IMAGES_AT_ONCE = 16

# From a batch (images, size, size, 3) to each image's candidates (confidence, left, top, right, bottom; from 0 to 1).
Network = Callable[[np.ndarray], list[np.ndarray]]


def network_input(px: np.ndarray, size: int, means: tuple[float, float, float]) -> np.ndarray:
    """The image mirrored left to right, at size by size (nearest pixel), blue first, less the channel means."""
    h, w, channels = px.shape
    flipped = px[np.arange(size) * h // size][:, w - 1 - np.arange(size) * w // size]
    colours = np.repeat(flipped, 3, axis=2) if channels == 1 else flipped[:, :, 2::-1]
    return colours.astype(np.float32) - np.array(means, np.float32)


def find_boxes(images: DataFrame, load_network: Callable[[], Network], least: float = 0.7, size: int = 300,
               means: tuple[float, float, float] = CHANNEL_MEANS) -> DataFrame:
    """One row per candidate with a confidence above ``least``, in whole pixels of the mirrored image.

    ``images`` are usable ones. ``load_network`` runs once in every task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, names = load_network(), [c.split()[0] for c in BOXES.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), IMAGES_AT_ONCE):
                part = list(batch.iloc[start:start + IMAGES_AT_ONCE].itertuples(index=False))
                found = network(np.stack([network_input(pixels(image), size, means) for image in part]))
                yield pd.DataFrame([
                    (image.image_id, i, float(c[0]), int(c[1] * image.width), int(c[2] * image.height),
                     int(c[3] * image.width), int(c[4] * image.height))
                    for image, candidates in zip(part, found) for i, c in enumerate(candidates) if c[0] > least],
                    columns=names)
    return images.select("image_id", "height", "width", "channels", "data").mapInPandas(run, BOXES)
