"""Configuration job outcomes as a stream: one final row per submission.

State is kept per (host, job id). A submission is decided once event time
has moved past what could still change it: the earliest success poll in
its deadline window (completed) or the end of the window (timed_out).
Rejected submissions are decided on arrival. Late rows within the
watermark delay are still used; copies of a submission are recognised by
event_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rackline.functions.shipping import ship_by_value
from rackline.operators.jobs import DEADLINE_S, success_code
from rackline.streaming.auth import LATENESS, heartbeat_or

ship_by_value(__name__)

OUTCOME_SCHEMA = ("event_id long, host string, job_id string, outcome string, "
                  "finished_at timestamp")
STATE_SCHEMA = ("sub_id array<long>, sub_ts array<long>, sub_code array<string>, "
                "sub_rejected array<boolean>, poll_ts array<long>, poll_out array<string>, "
                "done_id array<long>, done_ts array<long>")
DEADLINE_US = DEADLINE_S * 1_000_000


def _to_us(series: pd.Series) -> list[int]:
    if getattr(series.dtype, "tz", None) is not None:
        series = series.dt.tz_convert("UTC").dt.tz_localize(None)
    return series.astype("datetime64[us]").astype("int64").tolist()


def _job_state(key, batches: Iterator[pd.DataFrame], state: GroupState):
    host, job_key = key
    if host is None:
        return
    # Submissions without a job id share the NULL key of their host; no poll matches it.
    job_id = job_key
    if state.exists:
        cols = [list(c or []) for c in state.get]
    else:
        cols = [[] for _ in range(8)]
    sub_id, sub_ts, sub_code, sub_rej, poll_ts, poll_out, done_id, done_ts = cols
    known = set(sub_id) | set(done_id)
    if not state.hasTimedOut:
        for pdf in batches:
            ts = _to_us(pdf["ts"])
            for i, rec in enumerate(pdf.itertuples(index=False)):
                if rec.phase == "submit":
                    if rec.event_id in known:
                        continue
                    known.add(rec.event_id)
                    sub_id.append(rec.event_id)
                    sub_ts.append(ts[i])
                    sub_code.append(rec.code)
                    sub_rej.append(bool(rec.rejected))
                else:
                    poll_ts.append(ts[i])
                    poll_out.append(rec.out or "")
    wm = state.getCurrentWatermarkMs() * 1000
    rows = []
    keep = ([], [], [], [])
    wake = []
    for e, t, code, rej in zip(sub_id, sub_ts, sub_code, sub_rej):
        if rej:
            rows.append((e, host, None, "rejected", None))
            done_id.append(e)
            done_ts.append(t)
            continue
        hits = [p for p, o in zip(poll_ts, poll_out)
                if t <= p <= t + DEADLINE_US and code is not None and code in o]
        first = min(hits) if hits else None
        if first is not None and first < wm:
            rows.append((e, host, job_id, "completed", first))
        elif first is None and t + DEADLINE_US < wm:
            rows.append((e, host, job_id, "timed_out", None))
        else:
            for lst, v in zip(keep, (e, t, code, rej)):
                lst.append(v)
            wake.append(first if first is not None else t + DEADLINE_US)
            continue
        done_id.append(e)
        done_ts.append(t)
    horizon = min([wm] + keep[1])
    polls = [(p, o) for p, o in zip(poll_ts, poll_out) if p >= horizon]
    dones = [(e, t) for e, t in zip(done_id, done_ts) if t >= wm]
    if not keep[0] and not polls and not dones:
        state.remove()
    else:
        state.update((keep[0], keep[1], keep[2], keep[3], [p for p, _ in polls],
                      [o for _, o in polls], [e for e, _ in dones], [t for _, t in dones]))
        candidates = wake + [p for p, _ in polls] + [t for _, t in dones]
        state.setTimeoutTimestamp(max(min(candidates) // 1000 + 1,
                                      state.getCurrentWatermarkMs() + 1))
    if rows:
        frame = pd.DataFrame(rows, columns=["event_id", "host", "job_id", "outcome", "finished_at"])
        frame["finished_at"] = pd.to_datetime(frame["finished_at"], unit="us")
        yield frame


def job_outcome_stream(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming twin of :func:`rackline.operators.jobs.job_outcomes` (append mode)."""
    from rackline.operators.jobs import parse_submission
    timed = events.withWatermark("ts", lateness)
    rejected, job_id = parse_submission(F.col("output"))
    subs = timed.filter(heartbeat_or(F.col("phase") == "submit")).select(
        "event_id", "host", "ts", F.lit("submit").alias("phase"),
        job_id.alias("job_key"),
        success_code(F.col("direction")).alias("code"), rejected.alias("rejected"),
        F.lit(None).cast("string").alias("out"))
    out = F.upper(F.coalesce("output", F.lit("")))
    polls = timed.filter(heartbeat_or(
        (F.col("phase") == "poll") & F.col("job_id").isNotNull()
        & (out.contains("SYS043") | out.contains("SYS053")))).select(
        "event_id", "host", "ts", F.lit("poll").alias("phase"), F.col("job_id").alias("job_key"),
        F.lit(None).cast("string").alias("code"), F.lit(False).alias("rejected"), out.alias("out"))
    return subs.unionByName(polls).groupBy("host", "job_key").applyInPandasWithState(
        _job_state, OUTCOME_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
