"""Configuration export and import jobs on server controllers, and enrolment runs.

A submission's output names the job in a quoted status command; polls
report ``Message=[SYSnnn: ...]`` about every five seconds. A job counts as
completed only when its success code is seen within the deadline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.operators.commands import reply_checks

DEADLINE_S = 600
# Success message codes per job direction.
SUCCESS_CODES = (("export", "SYS043"), ("import", "SYS053"))

# Enrolment stages in run order with the exit code a failure in each gives.
ENROLMENT_STAGES = (("aborted", 9), ("security", 10), ("vnc", 20), ("users", 30),
                    ("profile", 40), ("gateway", 50), ("catalog", 60))
# Security, vnc, users and profile leave timed records.
RECORDED_STAGES = 4
# A host that is silent for longer than this starts a new run with its next step.
RUN_PAUSE_S = 3600


def success_code(direction) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, code in reversed(SUCCESS_CODES):
        expr = F.when(direction == name, F.lit(code)).otherwise(expr)
    return expr


def parse_submission(output: F.Column) -> tuple[F.Column, F.Column]:
    """(rejected, job_id) of a submission reply: rejected when it mentions an error in
    any case; otherwise the job id is the last word of its first quoted text."""
    quoted = F.regexp_extract(output, r'"([^"]*)"', 1)
    words = F.split(F.regexp_replace(quoted, r"\A\s+|\s+\z", ""), r"\s+")
    rejected = F.lower(F.coalesce(output, F.lit(""))).contains("error")
    return rejected, F.when(~rejected & (quoted != ""), F.element_at(words, -1))


def submissions(events: DataFrame) -> DataFrame:
    """Submit events with the job id they started, or rejected when the reply has an error."""
    subs = events.filter(F.col("phase") == "submit")
    rejected, job_id = parse_submission(F.col("output"))
    return subs.select("event_id", "host", "ts", "direction", rejected.alias("rejected"),
                       job_id.alias("job_id"))


def job_outcomes(events: DataFrame) -> DataFrame:
    """Outcome of every submitted job: rejected, completed (with finish time) or timed_out.

    Only polls that carry their direction's success code are joined back to
    the submission, on (host, job_id) with the deadline as a range filter.
    """
    unique = events.dropDuplicates(["event_id"])
    subs = submissions(unique)
    polls = (unique.filter(F.col("phase") == "poll")
             .select("host", "job_id", F.col("ts").alias("_poll_ts"),
                     F.upper(F.coalesce("output", F.lit(""))).alias("_out"), "direction")
             .filter(F.col("_out").contains("SYS043") | F.col("_out").contains("SYS053")))
    done = (subs.filter(F.col("job_id").isNotNull())
            .select("event_id", "host", "job_id", "ts", F.col("direction").alias("_dir"))
            .join(polls, ["host", "job_id"])
            .filter((F.col("_poll_ts") >= F.col("ts"))
                    & (F.col("_poll_ts") <= F.col("ts") + F.expr(f"INTERVAL {DEADLINE_S} SECONDS"))
                    & F.col("_out").contains(success_code(F.col("_dir"))))
            .groupBy("event_id").agg(F.min("_poll_ts").alias("finished_at")))
    outcome = (F.when(F.col("rejected"), F.lit("rejected"))
               .when(F.col("finished_at").isNotNull(), F.lit("completed"))
               .otherwise(F.lit("timed_out")))
    return (subs.join(done, "event_id", "left")
            .select("event_id", "host", "job_id", outcome.alias("outcome"), "finished_at"))


def job_duration_quantiles(events: DataFrame, outcomes: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile completion time per direction (approximate, rank error
    at most 1/``accuracy`` of the jobs), with exact job counts."""
    subs = events.filter(F.col("phase") == "submit").dropDuplicates(["event_id"]) \
        .select("event_id", "ts", "direction")
    done = outcomes.filter(F.col("outcome") == "completed").join(subs, "event_id")
    duration = (F.col("finished_at").cast("double") - F.col("ts").cast("double"))
    q = F.percentile_approx(duration, [0.5, 0.95], accuracy)
    return done.groupBy("direction").agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q")) \
        .select("direction", "jobs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def enrolment_steps(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Enrolment steps on record: host, ts, stage and whether the step went well.

    A written setting is a step of the stage that writes it and must be acknowledged. A profile
    export is the profile stage and must complete. Attaching the gateway and filling the catalog
    leave no timed record.
    """
    setting = F.coalesce("command", F.lit(""))
    stage = (F.when(setting.contains("iDRAC.Users.") | setting.contains("iDRAC.IPMILan."), "users")
             .when(setting.contains("iDRAC.VNCServer."), "vnc")
             .when(setting.contains("iDRAC.LocalSecurity.") | setting.contains("OS-BMC"),
                   "security"))
    written = (captures.filter("kind = 'command_reply'")
               .select("capture_id", "host", "ts", stage.alias("stage"),
                       reply_checks(F.col("output"))["ack"].alias("ok"))
               .filter("stage IS NOT NULL").dropDuplicates(["capture_id"]).drop("capture_id"))
    exports = (events.filter("phase = 'submit' AND direction = 'export'")
               .select("event_id", "ts").dropDuplicates(["event_id"]))
    profiles = job_outcomes(events).join(exports, "event_id").select(
        "host", "ts", F.lit("profile").alias("stage"), (F.col("outcome") == "completed").alias("ok"))
    return written.unionByName(profiles)


def enrolment_outcomes(steps: DataFrame, pause_s: int = RUN_PAUSE_S) -> DataFrame:
    """First failing stage of each enrolment run and its exit code.

    Steps of one host belong to one run until it pauses for longer than ``pause_s``. The code is
    0 when every recorded stage was passed, and NULL when the run stopped before the last one.
    """
    order = Window.partitionBy("host").orderBy("ts")
    pause = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(order))
    runs = (steps.withColumn("starts", F.when(pause <= pause_s * 1_000_000, 0).otherwise(1))
            .withColumn("run_no", F.sum("starts").over(order)))
    number = F.lit(None).cast("int")
    for i, (name, _) in enumerate(ENROLMENT_STAGES):
        number = F.when(F.col("stage") == name, i).otherwise(number)
    codes = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(code).alias("code"))
                      for name, code in ENROLMENT_STAGES])
    per_run = runs.groupBy("host", "run_no").agg(
        F.min("ts").alias("started_at"), F.min(F.when(~F.col("ok"), number)).alias("failed"),
        F.count_distinct("stage").alias("stages"))
    failure = F.get(codes, F.col("failed"))
    return per_run.select(
        F.concat_ws("#", "host", "run_no").alias("run_id"), "host", "started_at",
        failure["stage"].alias("failed_stage"),
        F.when(F.col("failed").isNotNull(), failure["code"])
        .when(F.col("stages") == RECORDED_STAGES, 0).alias("code"))
