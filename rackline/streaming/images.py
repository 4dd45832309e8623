"""Image libraries kept current from file create and delete notifications.

Notifications come from a file share; here they can also be derived from
successive recorded listings of a store (what appeared and what vanished
between two listings). The stream keeps, per (library, file), the latest
operation by (ts, event_id); no watermark is needed because the state is
one row per file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackline.operators.inventory import bootable_image
from rackline.sources.captures import line_arrays
from rackline.streaming.auth import _drain

FILE_EVENT_SCHEMA = ("library string, name string, depth int, file_type string, "
                     "event_id long, ts timestamp, op string")
LISTING_HEADER = "Volid"
_ISO_FIELD = r"\A\s*([^:/\s]+):iso/(\S+)"


def listing_events(captures: DataFrame) -> DataFrame:
    """Create and delete notifications implied by consecutive ISO listings of each store.

    Each listing is compared with the previous listing of the same host and
    store (a window over one store's listings); the first listing creates
    every file it shows. Output without the listing's header, such as an error
    reply, says nothing about the files and is left out.
    """
    arrays = line_arrays(captures.filter(F.col("kind") == "volume_list")
                         .dropDuplicates(["capture_id"])) \
        .filter(F.exists("lines", lambda l: l.contains(LISTING_HEADER)))
    files = arrays.select(
        "host", "storage", "capture_id", "ts",
        F.array_distinct(F.filter(F.transform(
            "lines", lambda l: F.struct(F.regexp_extract(l, _ISO_FIELD, 1).alias("store"),
                                        F.regexp_extract(l, _ISO_FIELD, 2).alias("path"))),
            lambda e: e["store"] != "")).alias("files"))
    w = Window.partitionBy("host", "storage").orderBy("ts", "capture_id")
    prev = F.coalesce(F.lag("files").over(w), F.array().cast(files.schema["files"].dataType))
    diffed = files.select("host", "capture_id", "ts",
                          F.array_except("files", prev).alias("_created"),
                          F.array_except(prev, "files").alias("_deleted"))
    events = diffed.select("host", "capture_id", "ts", F.explode(F.concat(
        F.transform("_created", lambda f: F.struct(f.alias("f"), F.lit("create").alias("op"))),
        F.transform("_deleted", lambda f: F.struct(f.alias("f"), F.lit("delete").alias("op"))),
    )).alias("_e"))
    path = F.col("_e.f.path")
    return events.select(
        F.concat_ws("/", "host", F.col("_e.f.store")).alias("library"),
        path.alias("name"),
        F.size(F.split(path, "/")).cast("int").alias("depth"),
        F.lit("file").alias("file_type"),
        F.col("capture_id").alias("event_id"),
        "ts", F.col("_e.op").alias("op"))


def library_stream(file_events: DataFrame) -> DataFrame:
    """Per (library, name) of bootable images: whether the latest notification left it present."""
    kept = file_events.filter(bootable_image(F.col("name")))
    return (kept.groupBy("library", "name")
            .agg(F.max_by("op", F.struct("ts", "event_id")).alias("_op"))
            .select("library", "name", (F.col("_op") == "create").alias("present")))


def follow_library(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write the files that each batch changed to a folder of that batch.

    A batch that is repeated after a failure replaces only its own folder, so readers always
    find every earlier change.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (stream.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())
    _drain(query)


def current_library(changes: DataFrame) -> DataFrame:
    """Each file's state after its latest change."""
    return (changes.groupBy("library", "name")
            .agg(F.max_by("present", "batch").alias("present")))


def read_file_events(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(FILE_EVENT_SCHEMA).parquet(folder)
