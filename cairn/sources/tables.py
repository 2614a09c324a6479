"""Table loaders with explicit schemas.

Reading with a declared schema skips schema discovery and pins column types,
so a job fails fast on a changed file instead of computing with wrong types.
Only the columns a query selects are read from Parquet (Catalyst prunes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS, _DT, _B = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                                T.TimestampType(), T.DateType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WINE_MEASUREMENTS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
                     "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density",
                     "ph", "sulphates", "alcohol"]
ENGINE_SETTINGS = ["op_1", "op_2", "op_3"]
ENGINE_SENSORS = [f"meas_{i}" for i in range(1, 22)]

SCHEMAS: dict[str, T.StructType] = {
    "posts": _schema(("post_id", _L), ("posted_at", _TS), ("query", _S), ("username", _S),
                     ("display_name", _S), ("content", _S), ("lang", _S), ("like_count", _L),
                     ("reply_to_id", _L), ("fetched_at", _TS)),
    "passengers": _schema(("PassengerId", _L), ("Survived", _I), ("Pclass", _I), ("Name", _S),
                          ("Sex", _S), ("Age", _D), ("SibSp", _I), ("Parch", _I), ("Ticket", _S),
                          ("Fare", _D), ("Cabin", _S), ("Embarked", _S)),
    "wines": _schema(("wine_id", _L), ("color", _S), *[(c, _D) for c in WINE_MEASUREMENTS],
                     ("quality", _I)),
    "engine_cycles": _schema(("unit_num", _L), ("time_cycles", _I),
                             *[(c, _D) for c in ENGINE_SETTINGS + ENGINE_SENSORS],
                             ("nan1", _D), ("nan2", _D), ("source_file", _S)),
    "leads": _schema(("CRM_REFERENCE_ID", _S), ("CAMPUS_LOCATION", _S), ("UTM_SOURCE", _S),
                     ("UTM_MEDIUM", _S), ("UTM_CAMPAIGN", _S), ("SESSION_ID", _S),
                     ("TIMESTAMP", _TS), ("IP_ADDRESS", _S), ("PAGE_URL", _S), ("CITY", _S),
                     ("ZIP_CODE", _S), ("GENDER", _S), ("AGE", _I), ("STARTED_CLASSES", _S),
                     ("DATE_INQ", _DT), ("APPLICATION_CREATE_DATE", _DT),
                     ("APPLICATION_SUBMIT_DATE", _DT), ("APPLICATION_DECISION_DATE", _DT),
                     ("ENROLLED_DATE", _DT)),
    "images": _schema(("image_id", _L), ("subject", _S), ("classname", _S), ("img", _S),
                      ("height", _I), ("width", _I), ("channels", _I), ("data", _B)),
    "detections": _schema(("image_id", _L), ("model", _S),
                          ("detection_boxes", T.ArrayType(T.ArrayType(_D))),
                          ("detection_scores", T.ArrayType(_D)),
                          ("detection_classes", T.ArrayType(_I)), ("inferred_at", _TS)),
    "keypoint_maps": _schema(("image_id", _L), ("part", _I), ("y", _I), ("x", _I), ("prob", _D)),
    "swings": _schema(("record_no", _L), ("id", T.ArrayType(T.ArrayType(_L))),
                      ("youtube_id", T.ArrayType(_S)), ("player", T.ArrayType(_S)),
                      ("sex", T.ArrayType(_S)), ("club", T.ArrayType(_S)),
                      ("view", T.ArrayType(_S)), ("slow", T.ArrayType(T.ArrayType(_I))),
                      ("events", T.ArrayType(T.ArrayType(_I))),
                      ("bbox", T.ArrayType(T.ArrayType(_D))),
                      ("split", T.ArrayType(T.ArrayType(_I)))),
    "swing_files": _schema(("path", _S), ("size_bytes", _L), ("modified_at", _TS)),
    "lexicon": _schema(("term", _S), ("polarity", _D), ("subjectivity", _D), ("valence", _D),
                       ("kind", _S), ("replacement", _S), ("min_stem", _I)),
    "codebook": _schema(("scheme", _S), ("code", _S), ("name", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
