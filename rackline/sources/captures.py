"""Recorded device output: pick the latest capture per target and split it into lines.

A capture is the stored text output of one device command, keyed by host,
VM, store and kind. The same target is captured many times; most jobs read
only the latest capture, as numbered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET = ("host", "vm_id", "storage", "kind")
LINE_COLUMNS = ("capture_id", "host", "vm_id", "storage", "kind", "ts", "line_no", "line")


def latest_captures(captures: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The latest capture per (host, vm_id, storage, kind), NULLs equal.

    Greatest ts wins, ties to the greatest capture_id; copies of one
    capture are equal rows, so any of them is the winner. The whole row is
    kept by a grouped ``max_by``, which combines map-side: each task ships
    at most its own latest row per target, never every capture's output.
    """
    if kinds:
        captures = captures.filter(F.col("kind").isin(*kinds))
    cols = captures.columns
    return (captures.groupBy(*TARGET)
            .agg(F.max_by(F.struct(*cols), F.struct("ts", "capture_id")).alias("_r"))
            .select("_r.*"))


def capture_lines(captures: DataFrame) -> DataFrame:
    """One row per line of each capture's output, numbered from 1.

    Lines split at line feeds with one carriage return before each dropped;
    a final line break adds no empty line; NULL or empty output gives no rows.
    """
    body = F.regexp_replace(F.col("output"), r"\r?\n\z", "")
    return (captures.filter(F.col("output").isNotNull() & (F.col("output") != ""))
            .select("capture_id", "host", "vm_id", "storage", "kind", "ts",
                    F.posexplode(F.split(body, r"\r?\n")).alias("_pos", "line"))
            .select("capture_id", "host", "vm_id", "storage", "kind", "ts",
                    (F.col("_pos") + 1).cast("int").alias("line_no"), "line"))


def line_arrays(captures: DataFrame) -> DataFrame:
    """Each capture with its output as an array of lines, by the same rules as
    :func:`capture_lines`. Jobs that number matching lines within one output
    filter this array and ``posexplode`` it, which needs no shuffle."""
    body = F.regexp_replace(F.col("output"), r"\r?\n\z", "")
    return (captures.filter(F.col("output").isNotNull() & (F.col("output") != ""))
            .select("capture_id", "host", "vm_id", "storage", "kind", "ts",
                    F.split(body, r"\r?\n").alias("lines")))


def latest_line_arrays(captures: DataFrame, *kinds: str) -> DataFrame:
    """Line arrays of the latest capture of each target."""
    return line_arrays(latest_captures(captures, kinds or None))


def latest_lines(captures: DataFrame, *kinds: str) -> DataFrame:
    """Lines of the latest capture of each target, optionally of some kinds only."""
    return capture_lines(latest_captures(captures, kinds or None))


def ingest_captures(captures: DataFrame, out_path: str | None = None) -> DataFrame:
    """Build the lines table; with ``out_path`` write it partitioned by kind and read it back.

    Exact repeated rows (copies of one capture_id) collapse to one.
    """
    lines = latest_lines(captures)
    if out_path is None:
        return lines
    lines.write.mode("errorifexists").partitionBy("kind").parquet(out_path)
    spark = captures.sparkSession
    return spark.read.parquet(out_path).select(*LINE_COLUMNS)
