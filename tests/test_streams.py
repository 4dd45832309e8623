"""Streams equal their batch twins over several micro-batches, with disorder, copies and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rackline.operators import jobs as J
from rackline.sources.tables import Tables
from rackline.streaming import auth as SA
from rackline.streaming import jobs as SJ
from tests.conftest import rows


def _split_files(df, folder, parts, by_time=False):
    """Write ``df`` as ``parts`` files that arrive in order of event_id (which follows event
    time in auth_events) or, with ``by_time``, of ts (job_events ids do not follow time).
    Each file after the first also repeats copies of the last rows of the one before, so
    those copies arrive late, within the stream's lateness."""
    order = F.unix_micros("ts") if by_time else F.col("event_id")
    overlap = 20 * 60 * 1_000_000 if by_time else 20
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    width = (hi - lo) // parts + 1
    for p in range(parts):
        start, end = lo + p * width, lo + (p + 1) * width
        chunk = df.filter((order >= start) & (order < end))
        if p:
            chunk = chunk.unionByName(df.filter((order >= start - overlap) & (order < start)))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, table, build, out, ckpt, heartbeat, files_per_trigger=1):
    stream = SA.read_event_stream(spark, [folder] + ([heartbeat] if heartbeat else []), table,
                                  max_files_per_trigger=files_per_trigger)
    SA.run_to_table(build(stream), out, ckpt)


def _replay(spark, folder, table, build, work):
    """Stream ``folder`` file by file, then add the heartbeat that closes the replay and
    restart from the checkpoint; the heartbeat arrives after every data file."""
    out, ckpt, hb = f"{work}/out", f"{work}/ckpt", f"{work}/hb"
    os.makedirs(hb)
    _run(spark, folder, table, build, out, ckpt, hb)
    SA.write_heartbeat(spark, hb, table)
    _run(spark, folder, table, build, out, ckpt, hb)
    return spark.read.parquet(out)


def test_job_stream_equals_batch(spark, sf001):
    events = Tables(spark, sf001).job_events
    work = tempfile.mkdtemp(prefix="stream-jobs-")
    _split_files(events, f"{work}/in", 4, by_time=True)
    got = _replay(spark, f"{work}/in", "job_events", SJ.job_outcome_stream, work)
    assert got.count() == got.select("event_id").distinct().count()
    assert rows(got) == rows(J.job_outcomes(events).select(*got.columns))


def test_session_conflict_stream_with_restart_equals_batch(spark):
    from rackline.operators.sessions import session_conflicts
    from rackline.streaming import sessions as SS
    t0 = dt.datetime(2026, 1, 1)

    def s(i, res, a, b, excl):
        return (i, res, t0 + dt.timedelta(minutes=a), t0 + dt.timedelta(minutes=b), excl)

    # Made-up console sessions for the test: long ones span many chunks, one is copied,
    # one ends before it starts, and late records arrive after a restart.
    first = [s(1, "r", 0, 300, True), s(2, "r", 250, 260, False), s(3, "r", 100, 101, None),
             s(5, "q", 0, 10, False), s(6, "q", 5, 15, False), s(8, "r", 500, 400, True)]
    later = [s(1, "r", 0, 300, True), s(4, "r", 299, 400, False), s(7, "q", 5, 6, True),
             s(9, "q", 9, 200, True)]
    work = tempfile.mkdtemp(prefix="stream-sessions-")
    folder, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"

    def run():
        stream = SS.conflict_stream(SS.read_session_stream(spark, folder), max_session_s=3600)
        SA.run_to_table(stream, out, ckpt)

    spark.createDataFrame(first, SS.SESSION_SCHEMA).coalesce(1).write.parquet(folder)
    run()
    partial = spark.read.parquet(out).count()
    spark.createDataFrame(later, SS.SESSION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    run()
    got = spark.read.parquet(out)
    want = session_conflicts(spark.createDataFrame(first + later, SS.SESSION_SCHEMA))
    assert rows(got) == rows(want)
    assert 0 < partial < got.count()


def _most_state_rows(spark, stream, work):
    """Run ``stream`` into ``work``/out and return how many state rows it held at most."""
    before = spark.conf.get(SA.STATE_STORE_KEY)
    spark.conf.set(SA.STATE_STORE_KEY, SA.LIST_STATE_STORE)
    try:
        query = (stream.writeStream.format("parquet").option("path", f"{work}/out")
                 .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(SA.STATE_STORE_KEY, before)
    return max(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress)


def test_session_conflict_stream_packs_crowded_hours(spark, monkeypatch):
    """Many sessions share few state rows, in batches that meet each other's sessions."""
    from rackline.operators.sessions import session_conflicts
    from rackline.streaming import sessions as SS
    monkeypatch.setattr(SS, "PAIRS_AT_ONCE", 100)
    t0 = dt.datetime(2026, 1, 1)
    # Made-up sessions for the test: starts repeat, and some sessions reach into the next hour.
    made = [(i, f"r{i % 3}", t0 + dt.timedelta(seconds=i * 7 % 3600),
             t0 + dt.timedelta(seconds=i * 7 % 3600 + i % 97), i % 4 == 0) for i in range(1200)]
    work = tempfile.mkdtemp(prefix="stream-crowd-")
    for part in (made[:700], made[600:]):
        spark.createDataFrame(part, SS.SESSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{work}/in")
    stream = SS.conflict_stream(SS.read_session_stream(spark, f"{work}/in", 1))
    assert _most_state_rows(spark, stream, work) < len(made) / 10
    want = session_conflicts(spark.createDataFrame(made, SS.SESSION_SCHEMA))
    assert rows(spark.read.parquet(f"{work}/out")) == rows(want)


def test_breach_alerts_keep_few_state_rows_and_count_to_the_edges(spark):
    t0 = dt.datetime(2026, 1, 5)
    hour = dt.timedelta(hours=1)
    # Made-up logins for the test: two sources fail every 30 s and get in now and then, the
    # first time exactly an hour after their first failure. Every tenth login comes twice.
    made = [(i, "g", f"10.0.0.{i % 2}", t0 + dt.timedelta(seconds=30 * (i // 2)), None,
             i // 2 % 40 != 0 or i < 2) for i in range(800)]
    work = tempfile.mkdtemp(prefix="stream-breach-")
    schema = ("event_id long, gateway string, source_ip string, ts timestamp, user_name string, "
              "failed boolean")
    spark.createDataFrame(made + made[::10], schema).coalesce(1).write.parquet(f"{work}/in")
    SA.write_heartbeat(spark, f"{work}/end", "auth_events")
    stream = SA.breach_alerts(SA.read_event_stream(
        spark, [f"{work}/in", f"{work}/end"], "auth_events"))
    assert _most_state_rows(spark, stream, work) < len(made) / 10
    want = {e[0]: sum(f[5] and f[2] == e[2] and e[3] - hour <= f[3] <= e[3] for f in made)
            for e in made if not e[5]}
    assert max(want.values()) > 100
    assert rows(spark.read.parquet(f"{work}/out"), "event_id", "failures") == sorted(
        ((i, n) for i, n in want.items() if n >= 6), key=repr)
