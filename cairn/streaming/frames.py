"""Camera frames as a Structured Streaming job: mirror, 13 × 13 box blur, Parquet sink.

Frames are stateless, so each micro-batch is filtered where it is read; the
file sink's commit log and the checkpoint make a restart skip frames that are
already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.images import blur_frames

FRAME_SCHEMA = T.StructType([T.StructField("image_id", T.LongType()), T.StructField("height", T.IntegerType()),
                             T.StructField("width", T.IntegerType()), T.StructField("channels", T.IntegerType()),
                             T.StructField("data", T.BinaryType())])


def run_frame_filter(spark: SparkSession, frames_dir: str, sink_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = 1, size: int = 13) -> None:
    frames = (spark.readStream.schema(FRAME_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(frames_dir))
    readable = frames.where(F.col("data").isNotNull()
                            & (F.length("data") == F.col("height") * F.col("width") * F.col("channels")))
    query = (blur_frames(readable, size).writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def filtered_frames(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(sink_dir)
