"""Login events as a stream: burst flags, breach alerts and hourly counts.

The burst rule is sequential per (gateway, source): a failure counts only if the source is not
banned at that moment. Failures therefore wait in a list until the watermark has passed them, and
a timer then runs the rule over those that are final, in (ts, event_id) order. New failures are
only appended to the list. Rows up to the watermark delay late are still used, and a flag is
emitted as soon as its failure is final. Copies of an event are dropped when the rule runs, or as
late rows once the original has been processed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rackline.functions.shipping import ship_by_value
from rackline.operators.auth import BAN_US, LOOPBACK_PREFIX, THRESHOLD, WINDOW_US
from rackline.sources.tables import SCHEMAS

ship_by_value(__name__)

LATENESS = "6 hours"
HEARTBEAT_ID = -1
#: The state store that can append to a list without reading it.
LIST_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def heartbeat_or(cond: F.Column) -> F.Column:
    """``cond``, or the row is a heartbeat.

    Filters that do not mention event time are pushed below the watermark,
    so every filter of a replayed stream must let the heartbeat through.
    """
    return cond | (F.col("event_id") == HEARTBEAT_ID)


class BurstRule(StatefulProcessor):
    """Flags one source on one gateway."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._waiting = handle.getListState("waiting", "at long, event_id long")
        #: Counted failures, and when the last ban ends.
        self._state = handle.getValueState("state", "counted array<long>, banned_until long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Spark drops rows that were final before this batch, and so copies of processed ones.
        new = [(r["at"], r["event_id"]) for r in rows]
        if new and None not in key:
            self._waiting.appendList(new)
            self._wake(min(new)[0])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        final = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted(set(map(tuple, self._waiting.get())))
        due = [w for w in waiting if w[0] < final]
        held = self._state.get()
        counted, banned_until = (list(held[0]), held[1]) if held else ([], 0)
        for at, _ in due:
            if at < banned_until:
                continue
            counted = [c for c in counted if c >= at - WINDOW_US] + [at]
            if len(counted) >= THRESHOLD:
                yield Row(gateway=key[0], source_ip=key[1], at=at)
                counted, banned_until = [], at + BAN_US
        if due:
            rest = waiting[len(due):]
            if rest:
                self._waiting.put(rest)
                self._wake(rest[0][0])
            else:
                self._waiting.clear()
        needed_until = max([banned_until, *(c + WINDOW_US for c in counted[-1:])])
        if needed_until >= final:
            if due:
                self._state.update((counted, banned_until))
                self._wake(needed_until)
        elif held:
            self._state.clear()

    def _wake(self, at: int) -> None:
        """Have the rule run once the watermark has passed ``at``."""
        self._handle.registerTimer(at // 1000 + 1)

    def close(self) -> None:
        pass


def read_event_stream(spark: SparkSession, paths: list[str], table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of file streams over ``paths`` read with the table's declared schema.

    A path naming a single Parquet file is streamed as its folder filtered to
    that file name, since a file stream needs a folder.
    """
    import os
    streams = []
    for path in paths:
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        local = path.replace("file:", "", 1) if path.startswith("file:") else path
        if "://" not in local and os.path.isfile(local):
            folder, name = os.path.split(local)
            streams.append(reader.option("pathGlobFilter", name).parquet(folder))
        else:
            streams.append(reader.parquet(path))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def write_heartbeat(spark: SparkSession, folder: str, table: str, ts: str = "2200-01-01 00:00:00",
                    key_col: str | None = None) -> None:
    """Write one heartbeat row far in event time into ``folder``.

    A replay of a finished table appends it so the watermark passes every
    real event and all pending state is decided. Its key columns are NULL
    and every job drops it after the watermark.
    """
    schema = SCHEMAS[table]
    row = {f.name: None for f in schema.fields}
    frame = spark.createDataFrame([tuple(row.values())], schema).withColumn(
        "ts", F.to_timestamp(F.lit(ts)))
    for f in schema.fields:
        if f.name == "event_id":
            frame = frame.withColumn("event_id", F.lit(HEARTBEAT_ID).cast("long"))
        elif f.dataType.simpleString() == "boolean":
            frame = frame.withColumn(f.name, F.lit(False))
    frame.coalesce(1).write.mode("append").parquet(folder)


def burst_flags(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming flags of failed, non-loopback events, with state keyed by (gateway, source).

    A source's rule is sequential, so its state is the smallest unit; no state row grows with
    the number of sources. Needs :data:`LIST_STATE_STORE` as the state store.
    """
    failures = (events.withWatermark("ts", f"{lateness} 1 second")
                .filter(heartbeat_or(F.col("failed")
                                     & ~F.col("source_ip").startswith(LOOPBACK_PREFIX)))
                .select("event_id", "gateway", "source_ip", "ts", F.unix_micros("ts").alias("at")))
    flags = failures.groupBy("gateway", "source_ip").transformWithState(
        BurstRule(), "gateway string, source_ip string, at long", "append", "eventTime")
    return flags.select("gateway", "source_ip", F.timestamp_micros("at").alias("flagged_at"),
                        F.timestamp_micros(F.col("at") + BAN_US).alias("until"))


def hourly_stream(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming attempts, failures and failing sources per gateway and hour (append mode).

    An hour is emitted once the watermark passes its end; copies of an
    event are dropped within the watermark.
    """
    unique = (events.select("event_id", "gateway", "source_ip", "ts", "failed")
              .withWatermark("ts", lateness)
              .dropDuplicatesWithinWatermark(["event_id"])
              .filter(F.col("event_id") != HEARTBEAT_ID))
    # Counting per source first keeps every state row small, however many sources there are.
    per_source = (unique.groupBy("gateway", "source_ip", F.window("ts", "1 hour").alias("h"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed")))
    failing = (F.col("n_failed") > 0) & F.col("source_ip").isNotNull()
    return (per_source
            .groupBy("gateway", F.window(F.window_time("h"), "1 hour").alias("w"))
            .agg(F.sum("n").alias("attempts"), F.sum("n_failed").alias("failures"),
                 F.count_if(failing).alias("sources"))
            .select("gateway", F.col("w.start").alias("hour_start"),
                    F.col("attempts").cast("long"), F.col("failures").cast("long"),
                    F.col("sources").cast("long")))


BREACH_FAILURES = 6


def breach_alerts(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Successful logins that follow at least six failures of their source within an hour.

    Events are gathered per gateway, source and span of two hours, a new span beginning every
    hour. Each login is judged in the span whose second hour it falls into, which holds all the
    failures that count for it. A span is judged once, when rows that could still change it would
    be too late. Copies of an event are the same member of a set.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    remote = ~F.col("source_ip").startswith(LOOPBACK_PREFIX) & F.col("gateway").isNotNull()
    failed, judged = F.col("failed"), F.col("ts") >= F.col("span.start") + hour
    spans = (events.withWatermark("ts", f"{lateness} 1 second").filter(heartbeat_or(remote))
             .withColumn("span", F.window("ts", "2 hours", "1 hour")).filter(failed | judged)
             .groupBy("gateway", "source_ip", "span")
             .agg(F.collect_set(F.when(failed, F.struct("ts", "event_id"))).alias("failures"),
                  F.collect_set(F.when(~failed & judged, F.struct("event_id", "ts", "user_name")))
                  .alias("logins")))
    at = F.col("login.ts")
    before = F.filter("failures", lambda f: (f["ts"] >= at - hour) & (f["ts"] <= at))
    return (spans.filter(F.size("failures") >= BREACH_FAILURES)
            .select("gateway", "source_ip", "failures", F.explode("logins").alias("login"))
            .select("login.event_id", "gateway", "source_ip", "login.ts", "login.user_name",
                    F.size(before).cast("long").alias("failures"))
            .filter(F.col("failures") >= BREACH_FAILURES))


def _drain(query) -> None:
    """Process everything available, including the batches that only advance the
    watermark and fire timeouts, then stop the query."""
    try:
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_to_table(stream: DataFrame, out_path: str, checkpoint: str,
                 partition_by: list[str] | None = None) -> None:
    """Run a streaming query over everything available and append it to a Parquet table.

    The file sink's commit log and the checkpoint make a restart neither
    lose nor repeat rows.
    """
    writer = (stream.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(processingTime="0 seconds"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE_KEY)
    conf.set(STATE_STORE_KEY, LIST_STATE_STORE)
    try:
        query = writer.start()
        _drain(query)
    finally:
        conf.set(STATE_STORE_KEY, before)
