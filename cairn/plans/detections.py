"""Detector and pose-network post-processing over stored model outputs.

Detections arrive as parallel arrays per image; they are zipped and exploded
into one row per box, filtered on score, scaled to the pixel size of their
image and named from the code book. Heat-map peaks are one grouped
``max_by`` per (image, part), which Spark partially aggregates before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.common import codebook_map
from cairn.session import run_dir
from cairn.sources.tables import read_table

OBJECT_MODEL = "centernet_hg104_512"
FACE_MODEL = "face_ssd_300"
OBJECT_MIN_SCORE = 0.3
FACE_MIN_SCORE = 0.7
GRID_ROWS, GRID_COLS = 12, 9
KEYPOINT_MIN_PROB = 0.1


def detections_once(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    det = read_table(spark, base_dir, "detections")
    if model is not None:
        det = det.where(F.col("model") == model)
    return det.dropDuplicates(["image_id", "model"])


def boxes(detections: DataFrame) -> DataFrame:
    """One row per box: image_id, model, box_index (from 0), box array, score, class id."""
    zipped = F.arrays_zip("detection_boxes", "detection_scores", "detection_classes")
    exploded = detections.select("image_id", "model", F.posexplode(zipped).alias("box_index", "d"))
    return exploded.select("image_id", "model", F.col("box_index").cast("int"),
                           F.col("d.detection_boxes").alias("box"), F.col("d.detection_scores").alias("score"),
                           F.col("d.detection_classes").alias("class_id"))


def kept(b: DataFrame) -> DataFrame:
    """Object boxes scoring at least 0.3 (0.3 kept), face boxes strictly above 0.7."""
    return b.where(((F.col("model") == OBJECT_MODEL) & (F.col("score") >= OBJECT_MIN_SCORE))
                   | ((F.col("model") == FACE_MODEL) & (F.col("score") > FACE_MIN_SCORE)))


def _sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "images").select("image_id", "height", "width")


def _pixel(frac, size):
    return (frac * size).cast("int")


def _names(spark: SparkSession, base_dir: str, scheme: str) -> DataFrame:
    return F.broadcast(codebook_map(spark, base_dir, scheme).select(F.col("code").alias("_code"),
                                                                    F.col("name").alias("class_name")))


def object_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    b = kept(boxes(detections_once(spark, base_dir, OBJECT_MODEL))).join(_sizes(spark, base_dir), "image_id", "left")
    named = b.join(_names(spark, base_dir, "detector"), F.col("class_id").cast("string") == F.col("_code"), "left")
    h, w = F.col("height"), F.col("width")
    return named.select("image_id", "box_index", "class_id", "class_name", "score",
                        _pixel(F.get("box", 0), h).alias("y_min"), _pixel(F.get("box", 1), w).alias("x_min"),
                        _pixel(F.get("box", 2), h).alias("y_max"), _pixel(F.get("box", 3), w).alias("x_max"))


def object_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object boxes scoring at least 0.3, named and in pixels; box counts per class are written."""
    work = run_dir(spark, "object_detection_job")
    object_boxes(spark, base_dir).write.parquet(f"{work}/boxes")
    out = spark.read.parquet(f"{work}/boxes")
    (out.groupBy("class_id", "class_name").agg(F.count(F.lit(1)).alias("n_boxes"))
     .write.parquet(f"{work}/class_counts"))
    return out


def face_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Face boxes scoring above 0.7, in pixels of their image."""
    b = kept(boxes(detections_once(spark, base_dir, FACE_MODEL))).join(_sizes(spark, base_dir), "image_id", "left")
    h, w = F.col("height"), F.col("width")
    return b.select("image_id", "box_index", "score",
                    _pixel(F.get("box", 0), w).alias("x_min"), _pixel(F.get("box", 1), h).alias("y_min"),
                    _pixel(F.get("box", 2), w).alias("x_max"), _pixel(F.get("box", 3), h).alias("y_max"))


def detection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept boxes and images with a kept box, per model and class."""
    b = kept(boxes(detections_once(spark, base_dir)))
    counts = b.groupBy("model", "class_id").agg(F.count(F.lit(1)).alias("n_boxes"),
                                                F.count_distinct("image_id").alias("n_images"))
    names = (read_table(spark, base_dir, "codebook").where(F.col("scheme").isin("detector", "face"))
             .dropDuplicates(["scheme", "code"])
             .select(F.when(F.col("scheme") == "detector", OBJECT_MODEL).otherwise(FACE_MODEL).alias("_m"),
                     F.col("code").alias("_code"), F.col("name").alias("class_name")))
    joined = counts.join(F.broadcast(names), (F.col("model") == F.col("_m"))
                         & (F.col("class_id").cast("string") == F.col("_code")), "left")
    return joined.select("model", "class_id", "class_name", "n_boxes", "n_images")


def keypoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak cell of each part heat map per image, rescaled to pixels, present above 0.1."""
    # Repeated cells are exact copies and cannot change a peak, so no separate de-duplication pass is needed.
    maps = read_table(spark, base_dir, "keypoint_maps")
    order = F.when(F.col("prob").isNotNull(), F.struct(F.col("prob"), -F.col("y"), -F.col("x")))
    peaks = maps.groupBy("image_id", "part").agg(F.max_by(F.struct("y", "x", "prob"), order).alias("pk"))
    sized = peaks.join(_sizes(spark, base_dir), "image_id", "left")
    present = F.coalesce(F.col("pk.prob") > KEYPOINT_MIN_PROB, F.lit(False))
    parts = F.broadcast(codebook_map(spark, base_dir, "pose_part").select(F.col("code").alias("_code"),
                                                                          F.col("name").alias("part_name")))
    named = sized.join(parts, F.col("part").cast("string") == F.col("_code"), "left")
    return named.select("image_id", "part", "part_name", F.col("pk.y").alias("y"), F.col("pk.x").alias("x"),
                        F.col("pk.prob").alias("prob"), present.alias("present"),
                        F.when(present, F.expr(f"(width * pk.x) div {GRID_COLS}")).cast("int").alias("px_x"),
                        F.when(present, F.expr(f"(height * pk.y) div {GRID_ROWS}")).cast("int").alias("px_y"))


def pose_keypoint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return keypoints(spark, base_dir)


def pose_limbs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limbs (code-book part pairs) whose two keypoints are present, with both ends in pixels."""
    present = keypoints(spark, base_dir).where("present").select("image_id", "part", "px_x", "px_y")
    limbs = F.broadcast(codebook_map(spark, base_dir, "pose_limb").select(
        F.col("code").alias("limb"), F.split("code", "-").getItem(0).cast("int").alias("part_a"),
        F.split("code", "-").getItem(1).cast("int").alias("part_b")))
    a = present.join(limbs, present["part"] == limbs["part_a"]).select(
        "image_id", "limb", "part_a", "part_b", F.col("px_x").alias("a_x"), F.col("px_y").alias("a_y"))
    b = present.select("image_id", F.col("part").alias("part_b"), F.col("px_x").alias("b_x"), F.col("px_y").alias("b_y"))
    return a.join(b, ["image_id", "part_b"]).select("image_id", "limb", "part_a", "part_b", "a_x", "a_y", "b_x", "b_y")


# ---- expected results as SQL (DuckDB) -------------------------------------------------

_BOXES_SQL = """
(SELECT image_id, model, unnest(detection_boxes) AS box, unnest(detection_scores) AS score,
        unnest(detection_classes) AS class_id, generate_subscripts(detection_scores, 1) - 1 AS box_index
 FROM (SELECT DISTINCT ON (image_id, model) * FROM detections))
"""

OBJECT_DETECTION_JOB_SQL = f"""
SELECT b.image_id, b.box_index::INTEGER AS box_index, class_id, c.name AS class_name, score,
       trunc(box[1] * i.height)::INTEGER AS y_min, trunc(box[2] * i.width)::INTEGER AS x_min,
       trunc(box[3] * i.height)::INTEGER AS y_max, trunc(box[4] * i.width)::INTEGER AS x_max
FROM {_BOXES_SQL} b LEFT JOIN images i USING (image_id)
LEFT JOIN (SELECT DISTINCT ON (code) code, name FROM codebook WHERE scheme = 'detector') c ON c.code = b.class_id::VARCHAR
WHERE model = 'centernet_hg104_512' AND score >= 0.3
"""

FACE_DETECTION_JOB_SQL = f"""
SELECT b.image_id, b.box_index::INTEGER AS box_index, score,
       trunc(box[1] * i.width)::INTEGER AS x_min, trunc(box[2] * i.height)::INTEGER AS y_min,
       trunc(box[3] * i.width)::INTEGER AS x_max, trunc(box[4] * i.height)::INTEGER AS y_max
FROM {_BOXES_SQL} b LEFT JOIN images i USING (image_id)
WHERE model = 'face_ssd_300' AND score > 0.7
"""

DETECTION_COUNTS_SQL = f"""
SELECT model, class_id, any_value(c.name) AS class_name, count(*) AS n_boxes, count(DISTINCT image_id) AS n_images
FROM {_BOXES_SQL} b
LEFT JOIN (SELECT DISTINCT ON (scheme, code) scheme, code, name FROM codebook) c
  ON c.code = b.class_id::VARCHAR AND c.scheme = CASE WHEN model = 'centernet_hg104_512' THEN 'detector' ELSE 'face' END
WHERE (model = 'centernet_hg104_512' AND score >= 0.3) OR (model = 'face_ssd_300' AND score > 0.7)
GROUP BY model, class_id
"""

POSE_KEYPOINT_JOB_SQL = """
WITH m AS (SELECT DISTINCT ON (image_id, part, y, x) * FROM keypoint_maps),
pk AS (SELECT image_id, part,
              arg_max(y, (prob, -y, -x)) FILTER (WHERE prob IS NOT NULL) AS y,
              arg_max(x, (prob, -y, -x)) FILTER (WHERE prob IS NOT NULL) AS x,
              max(prob) AS prob FROM m GROUP BY image_id, part)
SELECT pk.image_id, pk.part, c.name AS part_name, pk.y, pk.x, pk.prob, coalesce(pk.prob > 0.1, false) AS present,
       CASE WHEN pk.prob > 0.1 THEN (i.width * pk.x) // 9 END::INTEGER AS px_x,
       CASE WHEN pk.prob > 0.1 THEN (i.height * pk.y) // 12 END::INTEGER AS px_y
FROM pk LEFT JOIN images i USING (image_id)
LEFT JOIN (SELECT DISTINCT ON (code) code, name FROM codebook WHERE scheme = 'pose_part') c ON c.code = pk.part::VARCHAR
"""

POSE_LIMBS_SQL = f"""
WITH k AS ({POSE_KEYPOINT_JOB_SQL}),
p AS (SELECT * FROM k WHERE present),
l AS (SELECT DISTINCT code AS limb, split_part(code, '-', 1)::INTEGER AS part_a, split_part(code, '-', 2)::INTEGER AS part_b
      FROM codebook WHERE scheme = 'pose_limb')
SELECT a.image_id, l.limb, l.part_a, l.part_b, a.px_x AS a_x, a.px_y AS a_y, b.px_x AS b_x, b.px_y AS b_y
FROM l JOIN p a ON a.part = l.part_a JOIN p b ON b.part = l.part_b AND b.image_id = a.image_id
"""
