"""Web archives (WARC) and their fixity: replicas compared by hash trees.

Every record is compressed on its own, so damage to a stored file stays within the
records whose bytes it hits. Every archive file gets a tree of hashes. Its leaves are
the records, as the stored byte ranges an index lists in order; a node hashes the range
its children cover. Equal roots prove equal files. Where they differ, only the children
of differing nodes are compared, down to the records that are damaged.
"""

from __future__ import annotations

import hashlib
import zlib
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cairn.llm.shared_tables import written

FILE_RECORDS = 2000
FAN = 16
_END = "\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member of its own.

    A member closes with the record's size, whose last byte is zero below 16 MiB. Longer
    records are followed by an empty member, so that a zero byte ends every record.
    """
    member = zlib.compress(record, wbits=31)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


@F.pandas_udf(BinaryType())
def _zipped(records: pd.Series) -> pd.Series:
    return records.map(gzip_member)


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 created: datetime | None = None) -> DataFrame:
    """A gzipped WARC 1.1 resource record (``value``) per page, dealt into files; nulls become empty.

    All records carry the same date in UTC, by default the time of the call.

    Within a file records stand in the order of ``record`` and ``rank``.
    """
    html = F.coalesce(html_col, F.lit(""))
    date = created or datetime.now(timezone.utc)
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                    F.lit(f">\r\nWARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Target-URI: "),
                    F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20"),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
                    F.lit(_END))
    files = -(-pages.count() // FILE_RECORDS) or 1
    return pages.select(F.pmod(F.xxhash64(id_col), F.lit(files)).cast("int").alias("file"),
                        F.col(id_col).alias("record"), F.xxhash64(html, url_col).alias("rank"),
                        _zipped(F.concat(head, html, F.lit(_END)).cast("binary")).alias("value"))


def archive_index(records: DataFrame) -> DataFrame:
    """Number (``at``) and stored byte range (``start``, ``end``) of every record in its file."""
    sizes = records.select("file", "record", "rank", F.octet_length("value").alias("size"))
    order = Window.partitionBy("file").orderBy("record", "rank")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return sizes.select("file", (F.row_number().over(order) - 1).alias("at"), "record",
                        (end - F.col("size")).alias("start"), end.alias("end"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC files, one in each folder ``file=<number>``."""
    # The text writer puts bytes out as they are and needs a separator: the zero byte that ends every record.
    value = F.expr("substring(value, 1, octet_length(value) - 1)").cast("string").alias("value")
    (records.repartition("file").sortWithinPartitions("file", "record", "rank").select("file", value)
     .write.partitionBy("file").option("lineSep", "\0").option("compression", "none").text(path))


def _leaves(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Hash of every indexed byte range of a replica as stored; what follows the last range is one more leaf."""
    files = (spark.read.format("binaryFile").load(f"{path}/file=*").select(
        F.regexp_extract("path", r"file=(\d+)", 1).cast("int").alias("file"), "content"))
    ranges = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("at", "start", "end"))).alias("ranges"))

    def hashed(batches):
        for batch in batches:
            for file, ranges, content in zip(*(batch.column(c) for c in ("file", "ranges", "content"))):
                data = memoryview(content.as_buffer() if content.is_valid else b"")
                cuts = [(r["start"], r["end"]) for r in ranges.as_py()]
                cuts.append((cuts[-1][1], max(len(data), cuts[-1][1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()] * len(cuts), pa.int32()), pa.array(range(len(cuts)), pa.int64()),
                     pa.array([hashlib.sha256(data[a:b]).digest() for a, b in cuts], pa.binary())],
                    ["file", "node", "hash"])

    return ranges.join(files, "file", "left").select("file", "ranges", "content").mapInArrow(
        hashed, "file int, node long, hash binary")


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Levels of each file's tree, leaves first; a node hashes the hashes of up to 16 children in order."""
    tree = [written(leaves, "hashes")]
    for _ in range(levels):
        children = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda c: F.hex(c["hash"]))
        tree.append(written(tree[-1].groupBy("file", F.floor(F.col("node") / FAN).alias("node")).agg(
            F.unhex(F.sha2(F.array_join(children, ""), 256)).alias("hash")), "hashes"))
    return tree


def damaged_records(spark: SparkSession, path: str, replica: str, index: DataFrame) -> DataFrame:
    """Records whose bytes differ between two replicas of an archive.

    ``index`` has file, at, record, start and end of every record. Returns these for each
    differing record; a null record stands for bytes behind the last one. A file missing on
    one side differs in all its records. Equal replicas and an empty index give no rows.
    """
    index = written(index.select("file", "at", "record", "start", "end"), "archive-index")
    longest = index.agg(F.max("at")).first()[0]
    if longest is None:
        return index
    levels, nodes = 0, longest + 2
    while nodes > 1:
        levels, nodes = levels + 1, -(-nodes // FAN)
    trees = [hash_tree(_leaves(spark, p, index), levels) for p in (path, replica)]
    suspect = None
    for level in range(levels, -1, -1):
        one, two = (tree[level] for tree in trees)
        if suspect is not None:
            parent = F.floor(F.col("node") / FAN)
            one = one.withColumn("parent", parent).join(suspect, ["file", "parent"], "left_semi").drop("parent")
        differ = one.alias("a").join(two.alias("b"), ["file", "node"]).where("a.hash <> b.hash").select("file", "node")
        suspect = differ.withColumnRenamed("node", "parent")
    return differ.join(index, (differ["file"] == index["file"]) & (differ["node"] == index["at"]), "left").select(
        differ["file"], F.col("node").alias("at"), "record", "start", "end")
