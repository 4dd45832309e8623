"""Console session lock conflicts as a stream.

Two sessions on one resource conflict when their half-open intervals overlap and at least one
holds an exclusive lock. Time is cut into cells of ``max_session`` length, and each session is
held in every cell that it reaches into. Its overlap with another one begins when the later of
the two starts, so a pair is found in the cell of that start and nowhere else. In each cell the
starts are sorted, and those inside a session are the stretch between two searches: the work
grows with the pairs that are found, not with those that could be.

Resources are dealt over a fixed number of groups, so that many quiet ones share one state row.
A cell is forgotten once the watermark has passed its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rackline.functions.shipping import ship_by_value

ship_by_value(__name__)

SESSION_SCHEMA = ("session_id long, resource_key string, started timestamp, ended timestamp, "
                  "exclusive boolean")
CONFLICT_SCHEMA = "resource_key string, session_a long, session_b long, overlap_us long"
#: What a cell holds of each session; the first three tell sessions apart.
HELD = ("resource_key", "session_id", "started", "ended", "exclusive")
LATENESS = "6 hours"
MAX_SESSION_S = 3600
#: Groups that the resources are dealt over.
GROUPS = 8
#: Pairs that are put together at once.
PAIRS_AT_ONCE = 500_000


def read_session_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Session records under ``path`` read as a file stream with the declared schema."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def conflicts_in_cell(sessions: dict[str, np.ndarray], new: np.ndarray, cell: int,
                      step: int) -> Iterator[pd.DataFrame]:
    """Conflicts that begin from ``cell`` on, before ``cell + step``, with a ``new`` session."""
    code, names = pd.factorize(sessions["resource_key"])
    ids, start, end, exclusive = (sessions[c] for c in HELD[1:])
    # One axis for all resources: each has its own stretch of ``step``.
    opened = code * step + np.maximum(start - cell, 0)
    closed = code * step + np.minimum(end - cell, step)
    for from_new in (True,) if new.all() else (True, False):
        for from_exclusive in (True, False):
            later = np.flatnonzero((start >= cell) & (new == from_new)
                                   & (exclusive == from_exclusive))
            later = later[np.argsort(opened[later])]
            earlier = np.flatnonzero((new | from_new) & (exclusive | from_exclusive))
            first = np.searchsorted(opened[later], opened[earlier])
            count = np.searchsorted(opened[later], closed[earlier]) - first
            cuts = np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1
            for part in np.split(np.arange(len(earlier)), cuts):
                n = count[part]
                a = np.repeat(earlier[part], n)
                b = later[np.arange(len(a)) + np.repeat(first[part] - np.cumsum(n) + n, n)]
                # Sessions that start together find each other twice, and themselves.
                once = (ids[a] != ids[b]) & ((start[a] < start[b]) | (ids[a] < ids[b]))
                a, b = a[once], b[once]
                if len(a):
                    yield pd.DataFrame({
                        "resource_key": names.take(code[a]),
                        "session_a": np.minimum(ids[a], ids[b]),
                        "session_b": np.maximum(ids[a], ids[b]),
                        "overlap_us": np.minimum(end[a], end[b]) - start[b]})


class ConflictRule(StatefulProcessor):
    """Pairs the arriving sessions of one cell with each other and with those held."""

    def __init__(self, step: int):
        self._step = step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        #: One packed table for each batch that brought sessions.
        self._held = handle.getListState("held", "sessions binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        cell = int(key[1])
        tables = [pa.ipc.open_stream(packed).read_all() for packed, in self._held.get()]
        n_held = sum(map(len, tables))
        tables += [pa.table({c: frame[c].to_numpy() for c in HELD}) for frame in rows]
        known = pa.concat_tables(tables)
        columns = {c: known[c].to_numpy() for c in HELD}
        places = {}
        for at, session in enumerate(zip(*(columns[c].tolist() for c in HELD[:3]))):
            places.setdefault(session, at)
        if len(places) < len(known):
            first = np.fromiter(places.values(), int)
            known, columns = known.take(first), {c: v[first] for c, v in columns.items()}
        if len(known) == n_held:
            return iter(())
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, known.schema) as out:
            out.write_table(known.slice(n_held))
        self._held.appendList([(packed.getvalue().to_pybytes(),)])
        self._handle.registerTimer((cell + self._step) // 1000 + 1)
        return conflicts_in_cell(columns, np.arange(len(known)) >= n_held, cell, self._step)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._held.clear()
        return iter(())

    def close(self) -> None:
        pass


def conflict_stream(sessions: DataFrame, max_session_s: int = MAX_SESSION_S,
                    lateness: str = LATENESS) -> DataFrame:
    """Streaming twin of :func:`rackline.operators.sessions.session_conflicts` (append mode).

    A session counts in the cells where it does not begin before the watermark. Copies are
    dropped, and sessions that end before they start are ignored, as in the batch job. Needs
    :data:`rackline.streaming.auth.LIST_STATE_STORE` as the state store.
    """
    step = max_session_s * 1_000_000
    start, end = F.unix_micros("started"), F.unix_micros("ended")
    pieces = (sessions.filter("ended > started AND session_id IS NOT NULL "
                              "AND resource_key IS NOT NULL")
              .select("session_id", "resource_key", start.alias("started"), end.alias("ended"),
                      F.coalesce("exclusive", F.lit(False)).alias("exclusive"),
                      F.explode(F.sequence(start - F.pmod(start, F.lit(step)), end - 1,
                                           F.lit(step).cast("long"))).alias("cell"))
              .withColumn("begins", F.timestamp_micros(F.greatest("cell", "started")))
              .withWatermark("begins", lateness)
              .withColumn("part", F.pmod(F.hash("resource_key"), F.lit(GROUPS))))
    return pieces.groupBy("part", "cell").transformWithStateInPandas(
        ConflictRule(step), CONFLICT_SCHEMA, "append", "eventTime")
