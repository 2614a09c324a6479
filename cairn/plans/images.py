"""Driver-camera image jobs: profiles, samples, features, preparation and a classifier."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators import images as im
from cairn.operators.face_boxes import Network, find_boxes
from cairn.operators.image_edits import Edit, basic_edits, edited, usable_images
from cairn.operators.profile import class_balance as balance
from cairn.operators.sampling import exact_holdout, sample_fraction as keep_fraction
from cairn.operators.sampling import sample_per_class as draw_per_class
from cairn.operators.udf import apply_rows as apply_row_fn
from cairn.plans.common import codebook_map, readable_images
from cairn.session import run_dir
from cairn.sources.image_files import write_images
from cairn.sources.tables import read_table

SEED = 42
NARROWEST = 100


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "images")


def _readable(spark: SparkSession, base_dir: str) -> DataFrame:
    return readable_images(_images(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of images per class label (null is a class)."""
    return balance(_images(spark, base_dir), "classname")


def narrowest(images: DataFrame, k: int = NARROWEST, ties: tuple[str, ...] = ("height", "image_id")) -> DataFrame:
    """The k narrowest images (by width, then the tie columns) with their rank."""
    order = [F.asc(c) for c in ("width", *ties)]
    top = images.select("image_id", "height", "width").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "image_id", "height",
                      "width", (F.col("height").cast("long") * F.col("width")).alias("area"))


def image_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Width, height and area of the 100 narrowest images."""
    return narrowest(_images(spark, base_dir))


def sample_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded half sample of the images without replacement."""
    return keep_fraction(_images(spark, base_dir).select("image_id", "classname"), "image_id", 0.5, SEED)


def sample_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five seeded draws with replacement per driver class."""
    return draw_per_class(_images(spark, base_dir).select("image_id", "classname"), "image_id", "classname", 5, SEED)


def image_profile(images: DataFrame, names: DataFrame) -> DataFrame:
    """Status, size, greyness, channel sums and means, dominant channel and class name per image."""
    st = im.status(F.col("data"), F.col("height"), F.col("width"), F.col("channels"))
    staged = images.withColumn("status", st).withColumn("area", F.col("height").cast("long") * F.col("width"))
    ok = F.col("status") == "ok"
    staged = staged.withColumn("_p", F.when(ok, im.pixel_profile()))
    r, g, b = F.col("_p.r_sum"), F.col("_p.g_sum"), F.col("_p.b_sum")
    dominant = (F.when((r > g) & (r > b), "red").when((g > r) & (g > b), "green")
                .when((b > r) & (b > g), "blue"))
    area = F.col("area").cast("double")
    joined = staged.join(F.broadcast(names.withColumnRenamed("code", "classname").withColumnRenamed("name", "class_name")),
                         "classname", "left")
    return joined.select("image_id", "classname", "class_name", "height", "width", "area", "status",
                         F.col("_p.is_grey").alias("is_grey"), r.alias("r_sum"), g.alias("g_sum"), b.alias("b_sum"),
                         (r / area).alias("r_mean"), (g / area).alias("g_mean"), (b / area).alias("b_mean"),
                         dominant.alias("dominant"))


def driver_image_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every image; write counts per class, the narrowest images and the quarantined ones."""
    work = run_dir(spark, "driver_image_profile_job")
    images = _images(spark, base_dir)
    image_profile(images, codebook_map(spark, base_dir, "driver")).write.parquet(f"{work}/profile")
    profile = spark.read.parquet(f"{work}/profile")
    balance(profile, "classname").write.parquet(f"{work}/class_counts")
    narrowest(profile, ties=("image_id",)).write.parquet(f"{work}/narrowest")
    profile.where(F.col("status") != "ok").select("image_id", "classname", "status").write.parquet(f"{work}/quarantine")
    return profile


def grayscale_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of readable images per class whose three channels agree at every pixel."""
    flagged = _readable(spark, base_dir).select("classname", im.pixel_profile().is_grey.alias("g"))
    return (flagged.groupBy("classname").agg(F.count(F.lit(1)).alias("n_images"), F.count_if("g").alias("n_grey"))
            .withColumn("share", F.col("n_grey") / F.col("n_images")))


def channel_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """255-bin histogram of each channel of each readable image over its own range."""
    return im.channel_histograms(_readable(spark, base_dir))


def convert_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean grey level, hue, saturation and value per readable image."""
    return _readable(spark, base_dir).select("image_id", im.colour_features().alias("c")).select("image_id", "c.*")


def gradient_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and maximum Sobel edge strength per readable image."""
    return (_readable(spark, base_dir).select("image_id", "classname", im.edge_features().alias("e"))
            .select("image_id", "classname", "e.*"))


def corner_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 50 strongest, well-separated corners per readable image."""
    return im.corner_table(_readable(spark, base_dir))


def prepare_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prepared 224 × 224 RGB images, skipped images with their reason)."""
    st = im.status(F.col("data"), F.col("height"), F.col("width"), F.col("channels"))
    staged = images.withColumn("status", st)
    prepared = im.prepared(staged.where(F.col("status") == "ok"))
    skipped = staged.where(F.col("status") != "ok").select("image_id", F.col("status").alias("reason"))
    return prepared, skipped


def image_preparation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three channels, nearest resize to 224 × 224 and a left-right flip, written as an image table."""
    work = run_dir(spark, "image_preparation_job")
    prepared, skipped = prepare_images(_images(spark, base_dir))
    write_images(prepared, f"{work}/prepared")
    skipped.write.parquet(f"{work}/skipped")
    return spark.read.parquet(f"{work}/prepared")


def image_edit_job(spark: SparkSession, base_dir: str, edits: dict[str, Edit] | None = None) -> DataFrame:
    """Every usable image in seven basic edits (or the caller's), written as one image table; the others are listed."""
    work = run_dir(spark, "image_edit_job")
    usable, skipped = usable_images(_images(spark, base_dir))
    write_images(edited(usable, edits or basic_edits()), f"{work}/edited")
    skipped.write.parquet(f"{work}/skipped")
    return spark.read.parquet(f"{work}/edited")


def face_inference_job(spark: SparkSession, base_dir: str, load_network: Callable[[], Network]) -> DataFrame:
    """Confident boxes of the caller's face network in every usable image; the other images are listed."""
    usable, skipped = usable_images(_images(spark, base_dir))
    skipped.write.parquet(f"{run_dir(spark, 'face_inference_job')}/skipped")
    return find_boxes(usable, load_network)


def augment_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four seeded random variants of every readable image."""
    return im.augment(_readable(spark, base_dir))


def apply_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's row function with several outputs: per-image channel means of readable images."""
    def channel_means(batch: pd.DataFrame) -> pd.DataFrame:
        out = [im.rgb(d, int(h), int(w), int(c)).reshape(-1, 3).mean(axis=0)
               for d, h, w, c in zip(batch["data"], batch["height"], batch["width"], batch["channels"])]
        return pd.DataFrame(out if out else np.zeros((0, 3)), columns=["r_mean", "g_mean", "b_mean"])

    readable = _readable(spark, base_dir).select("image_id", "data", "height", "width", "channels")
    return apply_row_fn(readable, ["data", "height", "width", "channels"], channel_means,
                        "r_mean double, g_mean double, b_mean double", keep=["image_id"])


def pooled_image_features(readable: DataFrame) -> DataFrame:
    """48 pooled features (4 × 4 grid, 3 channel means / 255) as a vector column."""
    return readable.withColumn("features", array_to_vector(im.pooled_features()))


def softmax_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic classifier of driver activity over pooled pixel features."""
    readable = _readable(spark, base_dir).where(F.col("classname").rlike("^c[0-9]$"))
    labelled = readable.withColumn("label", F.substring("classname", 2, 1).cast("double"))
    features = pooled_image_features(labelled).select("image_id", "label", "features")  # pixels stay out of the shuffle
    split = exact_holdout(features, "image_id", 0.2, SEED).cache()
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=1e-3).fit(split.where(F.col("role") == "train"))
    model.write().save(f"{run_dir(spark, 'softmax_head')}/model")
    scored = model.transform(split)
    probs = vector_to_array("probability")
    return scored.select("image_id", "role", F.concat(F.lit("c"), F.col("prediction").cast("int").cast("string"))
                         .alias("predicted"), F.array_max(probs).alias("probability"))


def linear_scorer() -> Callable[[np.ndarray], np.ndarray]:
    """A fixed linear model with ten classes over 48 pooled features."""
    weights = np.random.default_rng(SEED).normal(size=(48, 10))

    def predict(x: np.ndarray) -> np.ndarray:
        logits = (x - 0.5) @ weights
        logits -= logits.max(axis=1, keepdims=True)
        p = np.exp(logits)
        return p / p.sum(axis=1, keepdims=True)

    return predict


def batch_inference(spark: SparkSession, base_dir: str,
                    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] = linear_scorer) -> DataFrame:
    """Apply a caller's model to every readable image in batches.

    ``load_model`` runs once per worker and returns a function from a batch of pooled
    features (images by 48, from 0 to 1) to class scores (images by classes).
    """
    classify = predict_batch_udf(load_model, return_type=T.ArrayType(T.DoubleType()), batch_size=256,
                                 input_tensor_shapes=[[48]])
    feats = _readable(spark, base_dir).select("image_id", im.pooled_features().alias("x"))
    scored = feats.select("image_id", classify("x").alias("p"))
    return scored.select("image_id", (F.array_position("p", F.array_max("p")) - 1).cast("int").alias("predicted_class"),
                         F.array_max("p").alias("score"))


# ---- expected results as SQL (DuckDB) -------------------------------------------------

CLASS_BALANCE_SQL = """
SELECT classname, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM images) AS pct FROM images GROUP BY classname
"""

IMAGE_DIMENSIONS_SQL = """
SELECT row_number() OVER (ORDER BY width, height, image_id) AS rank, image_id, height, width,
       height::BIGINT * width AS area
FROM images ORDER BY width, height, image_id LIMIT 100
"""
