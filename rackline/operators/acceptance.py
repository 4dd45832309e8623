"""Proof from the records that controllers took their settings and servers are enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.functions.text import split_ws
from rackline.operators.catalog import spread_params
from rackline.operators.commands import parse_driver_commands, reply_checks
from rackline.operators.profiles import SECURITY_BASELINE, checked_settings

# Enrolment stage that each group of baseline settings proves, by the attribute's group.
SETTING_STAGES = {"LocalSecurity": 10, "OS-BMC": 10, "VNCServer": 20, "IPMILan": 30, "Users": 30,
                  "LCAttributes": 40}
PROFILE_STAGE = 40
CATALOG_STAGE = 60
VNC_PORT = "5901"
CONSOLE_COMMANDS = ("Dashboard", "Firmware reset", "Factory defaults")


def confirm_setting_changes(captures: DataFrame) -> DataFrame:
    """Each written controller setting: acknowledged, and confirmed by the next reading or not.

    Writes and readings of one setting of one controller are put in order; a write's reading
    is the row right after it, unless that is another write. Outputs are reduced to flags
    before the shuffle.
    """
    words = split_ws(F.col("command"))

    def is_command(kind: str, verb: str, size: int):
        return ((F.col("kind") == kind) & (F.size(words) == size)
                & (F.try_element_at(words, F.lit(1)) == "racadm")
                & (F.try_element_at(words, F.lit(2)) == verb))

    write = is_command("command_reply", "set", 4)
    text = F.coalesce("output", F.lit(""))
    steps = (captures.filter(write | is_command("setting_get", "get", 3))
             .select("capture_id", "host", "ts", write.alias("is_write"),
                     F.element_at(words, 3).alias("setting"),
                     F.try_element_at(words, F.lit(4)).alias("value"),
                     reply_checks(F.col("output"))["ack"].alias("acknowledged"),
                     text.contains("Enabled").alias("enabled"),
                     text.contains("Disabled").alias("disabled"))
             .dropDuplicates(["capture_id"]))
    order = Window.partitionBy("host", "setting").orderBy("ts", "capture_id")
    following = F.lead(F.struct("capture_id", "is_write", "enabled", "disabled")).over(order)
    read = F.when(~F.col("next.is_write"), F.col("next"))
    return (steps.withColumn("next", following).filter("is_write").withColumn("read", read)
            .select("capture_id", "host", "setting", "value", "acknowledged",
                    F.col("read.capture_id").alias("read_id"),
                    F.when(F.col("value") == "1", F.col("read.enabled"))
                    .when(F.col("value") == "0", F.col("read.disabled")).alias("confirmed")))


def _console_hosts(connections: DataFrame, params: DataFrame) -> DataFrame:
    """(host, entry) for every usable console entry of a server."""
    named = connections.select("connection_id", "name", "protocol")
    screens = (named.filter("name = 'VGA output' AND protocol = 'vnc'")
               .join(spread_params(params, ("hostname", "port")), "connection_id")
               .filter(F.col("port") == VNC_PORT).select(F.col("hostname").alias("host"), "name"))
    commands = (named.filter(F.col("name").isin(*CONSOLE_COMMANDS))
                .join(parse_driver_commands(params).filter("error IS NULL"), "connection_id")
                .select("host", "name"))
    return screens.unionByName(commands)


def accept_servers(captures: DataFrame, parsed_profiles: DataFrame, outcomes: DataFrame,
                   connections: DataFrame, params: DataFrame) -> DataFrame:
    """Enrolment stages that the records do not prove for each server; code 0 when none is open.

    ``parsed_profiles`` are the rows of ``parse_profiles``; ``outcomes`` are job outcomes with
    their direction. Every source is reduced to one row per host before it is joined.
    """
    hosts = captures.filter("kind = 'sysinfo'").select("host").distinct()
    stage = F.lit(None).cast("int")
    for group, code in SETTING_STAGES.items():
        stage = F.when(F.col("name").startswith(group + "."), code).otherwise(stage)
    wanted = {code: sum(SETTING_STAGES[name.split(".")[0]] == code
                        for _, name, _ in SECURITY_BASELINE)
              for code in sorted(set(SETTING_STAGES.values()))}
    right = F.col("value").eqNullSafe(F.col("expected"))
    settings = checked_settings(parsed_profiles).groupBy("host").agg(
        *[F.count_if(right & (stage == code)).alias(f"right_{code}") for code in wanted])
    exported = (outcomes.filter("direction = 'export' AND outcome = 'completed'")
                .select("host").distinct().withColumn("exported", F.lit(True)))
    entries = (_console_hosts(connections, params).groupBy("host")
               .agg(F.count_distinct("name").alias("entries")))

    def proved(code: int):
        done = F.coalesce(f"right_{code}", F.lit(0)) == wanted[code]
        return done & F.col("exported").isNotNull() if code == PROFILE_STAGE else done

    open_stages = F.array_compact(F.array(
        *[F.when(~proved(code), code) for code in wanted],
        F.when(F.coalesce("entries", F.lit(0)) < len(CONSOLE_COMMANDS) + 1, CATALOG_STAGE)))
    return (hosts.join(settings, "host", "left").join(exported, "host", "left")
            .join(entries, "host", "left").select("host", open_stages.alias("open_stages"))
            .select("host", F.coalesce(F.try_element_at("open_stages", F.lit(1)), F.lit(0))
                    .alias("code"), "open_stages"))
