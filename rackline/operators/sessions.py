"""Console sessions and controller state over time.

Lock conflicts: two recorded sessions on one resource conflict when their
half-open intervals overlap and at least one holds an exclusive lock.
Unsafe state: VNC and the lifecycle controller enabled at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_S = 60
#: Cells of each level are 2 ** GROWTH times as long as those of the level below.
GROWTH = 4


def with_cells(sessions: DataFrame) -> DataFrame:
    """Each stretch from bucket ``first`` to ``last`` with its cells: level, cell and whole.

    The stretch is put together from the longest cells that fit (``whole``). The cells above them,
    which it only reaches into, are listed too: at most two on each level. There are as many
    levels as the longest stretch needs.
    """
    longest = sessions.agg(F.max(F.col("last") - F.col("first") + 1)).first()[0] or 1
    top = (longest.bit_length() - 1) // GROWTH

    def lower(value: Column, bits: Column) -> Column:
        return F.call_function("shiftright", value, bits)

    def upper(value: Column, bits: Column) -> Column:
        return -lower(-value, bits)

    def cells(start: Column, end: Column, whole: int) -> Column:
        """Cells from ``start`` up to ``end``, the number doubled to hold ``whole`` as last bit."""
        return F.when(start < end, F.sequence(
            start * 2 + whole, end * 2 - 2 + whole, F.lit(2).cast("long"))).otherwise(
            F.array().cast("array<long>"))

    first, after, low, high, start, end = map(F.col, ("first", "_after", "_low", "_high", "_start",
                                                      "_end"))
    bits = F.col("level") * GROWTH
    levels = (sessions.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
              .withColumn("_after", F.col("last") + 1)
              .withColumns({"_low": lower(first, bits), "_high": lower(F.col("last"), bits),
                            "_start": upper(first, bits), "_end": lower(after, bits),
                            "_inner_start": upper(first, bits + GROWTH) * 2 ** GROWTH,
                            "_inner_end": lower(after, bits + GROWTH) * 2 ** GROWTH}))
    longer = (F.col("_inner_start") < F.col("_inner_end")) & (F.col("level") < top)
    found = F.concat(
        cells(start, F.when(longer, F.col("_inner_start")).otherwise(end), 1),
        cells(F.when(longer, F.col("_inner_end")).otherwise(end), end, 1),
        cells(low, F.when(low < start, low + 1).otherwise(low), 0),
        cells(high, F.when((high >= end) & ((low < high) | (low >= start)), high + 1)
              .otherwise(high), 0))
    return levels.select(*sessions.columns, "level", F.explode(found).alias("_cell")).select(
        *sessions.columns, "level", lower(F.col("_cell"), F.lit(1)).alias("cell"),
        (F.col("_cell").bitwiseAND(F.lit(1)) == 1).alias("whole"))


def session_conflicts(sessions: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Overlapping pairs on one resource with at least one exclusive session.

    Interval self join: a session is put together from cells of growing length, so one of a year
    takes some tens of rows. Two sessions overlap where a cell that one fills is the same as, or
    lies above, one that the other fills. A pair is kept only in the cell where its overlap
    begins, so it appears once, and hardly any pairs are compared that don't overlap.
    """
    s = (sessions.dropDuplicates(["session_id"]).filter(F.col("ended") > F.col("started"))
         .withColumn("exclusive", F.coalesce(F.col("exclusive"), F.lit(False))))
    first = F.floor(F.unix_micros("started") / (bucket_s * 1_000_000))
    last = F.floor((F.unix_micros("ended") - 1) / (bucket_s * 1_000_000))
    listed = with_cells(s.select("session_id", "resource_key", "started", "ended", "exclusive",
                                 first.alias("first"), last.alias("last")))
    place = ["resource_key", "level", "cell"]
    a = listed.filter("exclusive").select(
        *place, F.col("session_id").alias("a_id"), F.col("started").alias("a_start"),
        F.col("ended").alias("a_end"), F.col("whole").alias("a_whole"))
    b = listed.select(
        *place, F.col("session_id").alias("b_id"), F.col("started").alias("b_start"),
        F.col("ended").alias("b_end"), F.col("exclusive").alias("b_excl"),
        F.col("whole").alias("b_whole"))
    met = (a.filter("a_whole").join(b, place)
           .union(a.filter("NOT a_whole").join(b.filter("b_whole"), place)))
    start, end = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    size = F.pow(F.lit(2 ** GROWTH), "level").cast("long") * (bucket_s * 1_000_000)
    pairs = met.filter((F.col("a_id") != F.col("b_id")) & (start < end)
                       & (~F.col("b_excl") | (F.col("a_id") < F.col("b_id")))
                       & (F.floor(F.unix_micros(start) / size) == F.col("cell")))
    return pairs.select("resource_key",
                        F.least("a_id", "b_id").alias("session_a"),
                        F.greatest("a_id", "b_id").alias("session_b"),
                        (F.unix_micros(end) - F.unix_micros(start)).alias("overlap_us"))


def setting_states(captures: DataFrame) -> DataFrame:
    """VNC and lifecycle-controller switch readings from recorded ``get`` replies."""
    gets = captures.filter(F.col("kind") == "setting_get").dropDuplicates(["capture_id"])
    out = F.coalesce(F.col("output"), F.lit(""))
    vnc = F.regexp_extract(out, r"(?s)VNCServer[^\n]*\n(?:[^\n]*\n)*?\s*Enable=([^\r\n]*)", 1)
    lc = F.regexp_extract(out, r"LifecycleControllerState=([^\r\n]*)", 1)
    valid = ("Enabled", "Disabled")
    return gets.select("host", "ts", "capture_id",
                       F.when(F.trim(vnc).isin(*valid), F.trim(vnc)).alias("vnc"),
                       F.when(F.trim(lc).isin(*valid), F.trim(lc)).alias("lc"))


STATE_BUCKET_US = 24 * 3600 * 1_000_000


def unsafe_state_intervals(states: DataFrame, bucket_us: int = STATE_BUCKET_US) -> DataFrame:
    """Periods when both VNC and the lifecycle controller were enabled, per host.

    Each switch is carried forward from its last reading; an interval opens
    where both become enabled and closes at the next reading that turns
    either off (NULL end when that never happens). Readings are split into
    (host, day) buckets so a host with most of the readings is spread over
    tasks: the carry inside a bucket is a window over the bucket, and the
    switches at the end of earlier buckets come from a per-bucket summary of
    the same shuffled rows, scanned per host. Only the transitions, far
    fewer than readings, are ordered per host to pair each start with its end.
    """
    part = ["host", "_b"]
    w_in = Window.partitionBy(*part).orderBy("ts", "capture_id")
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_key = Window.partitionBy("host").orderBy("_b")
    readings = (states.filter(F.col("vnc").isNotNull() | F.col("lc").isNotNull())
                .withColumn("_b", F.floor(F.unix_micros("ts") / bucket_us))
                .filter(F.col("_b").isNotNull() & F.col("host").isNotNull())
                .withColumn("_vnc", F.last("vnc", ignorenulls=True).over(upto))
                .withColumn("_lc", F.last("lc", ignorenulls=True).over(upto)))
    order = F.struct("ts", "capture_id")
    summary = readings.groupBy(*part).agg(F.max_by("_vnc", order).alias("_bv"),
                                          F.max_by("_lc", order).alias("_bl"))
    before = w_key.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*part,
                             F.last("_bv", ignorenulls=True).over(before).alias("_cv"),
                             F.last("_bl", ignorenulls=True).over(before).alias("_cl"))

    def enabled(vnc, lc):
        return F.coalesce((vnc == "Enabled") & (lc == "Enabled"), F.lit(False))

    both = enabled(F.coalesce("_vnc", "_cv"), F.coalesce("_lc", "_cl"))
    # Of several readings at one time only the last one counts.
    next_ts = F.lead("ts").over(w_in)
    filled = (readings.join(carried, part).withColumn("_both", both)
              .withColumn("_next", next_ts)
              .filter(F.col("_next").isNull() | (F.col("_next") != F.col("ts"))))
    prev = F.coalesce(F.lag("_both").over(w_in), enabled(F.col("_cv"), F.col("_cl")))
    marks = (filled.withColumn("_prev", prev).filter(F.col("_both") != F.col("_prev"))
             .select("host", "ts", "capture_id", "_both"))
    w_marks = Window.partitionBy("host").orderBy("ts", "capture_id")
    paired = marks.withColumn("_next_ts", F.lead("ts").over(w_marks))
    return paired.filter(F.col("_both")).select(
        "host", F.col("ts").alias("start"), F.col("_next_ts").alias("end"))
