"""Raw outputs of device commands, collected from a folder of archives as they arrive.

A collector on site saves what each command printed, byte by byte, and delivers the outputs of a
run as one tar archive (:func:`pack_outputs`). So Spark reads few large files instead of very many
small ones, and commands that printed nothing are seen too, which it would not do with empty
files. The folder is followed as a stream: each archive is read once, also after a restart, and
the newest output per target is kept up to date.
"""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackline.functions.shipping import ship_by_value
from rackline.sources.captures import TARGET

ship_by_value(__name__)

#: What is told about each output beside its text; ``ts_us`` is in UTC microseconds.
LABELS = {"capture_id": int, "host": str, "vm_id": int, "storage": str, "kind": str, "ts_us": int}
OUTPUT_SCHEMA = ("capture_id long, host string, vm_id long, storage string, kind string, "
                 "ts_us long, output string")
#: What Spark tells about a file that it reads as a whole.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Archives are remembered as read for as long as this; older ones must not arrive any more.
REMEMBERED = "3650d"
FILES_PER_BATCH = 1_000


def pack_outputs(file: BinaryIO, outputs: Iterable[tuple[dict, bytes]]) -> None:
    """Write an archive of (labels, output); labels that are None or absent are missing."""
    with tarfile.open(fileobj=file, mode="w|", format=tarfile.PAX_FORMAT) as archive:
        for labels, output in outputs:
            member = tarfile.TarInfo(f"{labels['capture_id']}.out")
            member.size = len(output)
            member.pax_headers = {f"device.{k}": str(labels[k]) for k in LABELS
                                  if labels.get(k) is not None}
            archive.addfile(member, io.BytesIO(output))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            with tarfile.open(fileobj=io.BytesIO(content.as_py())) as archive:
                for member in archive:
                    told = {k: member.pax_headers.get(f"device.{k}") for k in LABELS}
                    if member.isfile() and told["capture_id"] is not None:
                        rows.append({k: v if v is None else LABELS[k](v) for k, v in told.items()}
                                    | {"output": archive.extractfile(member).read()
                                       .decode(errors="replace")})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [(k, pa.int64() if t is int else pa.string()) for k, t in LABELS.items()]
                + [("output", pa.string())]))


def read_output_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives (``*.tar``) in ``folder`` as a stream of captures.

    An archive must be complete when it gets its name, so collectors write it under another name
    first. It is unpacked in memory and should not be much larger than 100 MB.
    """
    archives = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
                .option("pathGlobFilter", "*.tar").option("maxFilesPerTrigger", FILES_PER_BATCH)
                .option("maxFileAge", REMEMBERED).load(folder))
    return (archives.select("content").mapInArrow(_unpack, OUTPUT_SCHEMA)
            .select("capture_id", *TARGET, F.timestamp_micros("ts_us").alias("ts"), "output"))


def follow_outputs(spark: SparkSession, folder: str, out_dir: str,
                        keep_running: bool = True) -> StreamingQuery:
    """Start keeping the newest output of each (host, vm_id, storage, kind) in ``out_dir``.

    The query runs until it is stopped, or with ``keep_running`` off until it has read what is
    there. Started again with the same ``out_dir`` it goes on with the archives that are new. Each
    batch writes the outputs that it changed to a folder of its own, so a repeated batch replaces
    nothing but itself.
    """
    captures = read_output_archives(spark, folder)
    newest = captures.groupBy(*TARGET).agg(F.max_by(
        F.struct("capture_id", "ts", "output"), F.struct("ts", "capture_id")).alias("newest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*TARGET, "newest.*").write.mode("overwrite")
         .parquet(f"{out_dir}/changes/batch={batch_id}"))

    stream = (newest.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return (stream.trigger(processingTime="5 seconds") if keep_running
            else stream.trigger(availableNow=True)).start()


def newest_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest output per target that :func:`follow_outputs` has found so far."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    return (changes.groupBy(*TARGET).agg(F.max_by(
        F.struct("capture_id", "ts", "output"), F.struct("ts", "capture_id")).alias("newest"))
        .select("newest.capture_id", *TARGET, "newest.ts", "newest.output"))
