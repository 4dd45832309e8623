"""Console driver command lines and controller command replies.

Stored console connections carry the driver command they run, such as
``idrac-ssh.sh -h HOST[:PORT] -u USER -p SECRET`` or, for VMs,
``proxmox-ve-ssh.sh ... -m VMID``. Parsing happens per row with a fold over
the words (``aggregate``), so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.functions.text import last_line, strip_line_breaks

SERVER_SCRIPT_PREFIX = "idrac-ssh"
VM_SCRIPT_PREFIX = "proxmox-ve-ssh"
VALUE_OPTIONS = ("-h", "-u", "-p", "-m")
DEFAULT_SSH_PORT = 22

def _fold(words: Column) -> Column:
    """Walk the option words: each of -h -u -p -m takes the next word, a later
    repetition overrides, anything else is an unknown option."""
    init = F.struct(*[F.lit(None).cast("string").alias(n)
                      for n in ("h", "u", "p", "m", "expect", "err")])

    def step(acc: Column, w: Column) -> Column:
        def field(name: str) -> Column:
            opt = "-" + name
            return (F.when(acc["err"].isNull() & (acc["expect"] == opt), w)
                    .otherwise(acc[name]))
        taking = acc["expect"].isNotNull()
        is_option = w.isin(*VALUE_OPTIONS)
        expect = F.when(acc["err"].isNotNull() | taking, F.lit(None).cast("string")) \
            .when(is_option, w).otherwise(F.lit(None).cast("string"))
        err = F.when(acc["err"].isNotNull(), acc["err"]) \
            .when(~taking & ~is_option, F.lit("unknown_option")) \
            .otherwise(F.lit(None).cast("string"))
        return F.struct(field("h").alias("h"), field("u").alias("u"), field("p").alias("p"),
                        field("m").alias("m"), expect.alias("expect"), err.alias("err"))

    return F.aggregate(words, init, step)


def parse_driver_commands(params: DataFrame) -> DataFrame:
    """Parse and check every stored console driver command line.

    The first error wins: unknown_option or missing_argument while reading
    the words, then missing_host, missing_user, missing_password,
    missing_vm (VM scripts only), bad_host (two or more ':' in the host).
    The port defaults to 22 when absent or empty.
    """
    words = F.split(F.regexp_replace(F.col("value"), r"\A +| +\z", ""), " +")
    cmds = (params.filter(F.col("name") == "command")
            .select("connection_id", words.alias("_w"))
            .withColumn("script", F.element_at("_w", 1))
            .filter(F.col("script").startswith(SERVER_SCRIPT_PREFIX)
                    | F.col("script").startswith(VM_SCRIPT_PREFIX))
            .withColumn("_s", _fold(F.slice("_w", 2, F.size("_w")))))
    s = F.col("_s")
    is_vm = F.col("script").startswith(VM_SCRIPT_PREFIX)
    error = (F.when(s["err"].isNotNull(), s["err"])
             .when(s["expect"].isNotNull(), F.lit("missing_argument"))
             .when(s["h"].isNull(), F.lit("missing_host"))
             .when(s["u"].isNull(), F.lit("missing_user"))
             .when(s["p"].isNull(), F.lit("missing_password"))
             .when(is_vm & s["m"].isNull(), F.lit("missing_vm"))
             .when(F.size(F.split(s["h"], ":", -1)) >= 3, F.lit("bad_host")))
    ok = error.isNull()
    host = F.substring_index(s["h"], ":", 1)
    port_text = F.when(F.instr(s["h"], ":") > 0, F.substring_index(s["h"], ":", -1))
    port = F.when(F.coalesce(port_text, F.lit("")) == "", F.lit(DEFAULT_SSH_PORT)) \
        .otherwise(port_text.try_cast("int"))
    return cmds.select(
        "connection_id", F.when(ok, F.col("script")).alias("script"),
        F.when(ok, host).alias("host"),
        F.when(ok, port).cast("int").alias("port"),
        F.when(ok, s["u"]).alias("user"),
        F.when(ok & is_vm, s["m"].try_cast("long")).alias("vm_id"),
        F.when(ok, s["p"].isNotNull()).alias("has_password"),
        error.alias("error"),
    )


def resource_keys(parsed: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Lock key of each parsed command: the target address, plus ``-<vm_id>`` for VMs.

    ``hosts`` (name, ip) maps host names to addresses; without it, or when a
    name is unknown, the name itself is the key.
    """
    ok = parsed.filter(F.col("error").isNull())
    if hosts is not None:
        ok = ok.join(hosts.select(F.col("name").alias("host"), "ip"), "host", "left") \
            .withColumn("host", F.coalesce("ip", "host"))
    key = F.when(F.col("vm_id").isNotNull(),
                 F.concat_ws("-", F.col("host"), F.col("vm_id").cast("string"))) \
        .otherwise(F.col("host"))
    return ok.select("connection_id", key.alias("resource_key"))


def reply_checks(output: Column) -> dict[str, Column]:
    """The reply tests used during enrolment, on output with trailing breaks removed."""
    text = strip_line_breaks(F.coalesce(output, F.lit("")))
    return {
        "ack": F.lower(last_line(text)).contains("success"),
        "submit": ~F.lower(text).contains("error"),
    }


def token_check(output: Column, token: str, mode: str) -> Column:
    """Case-sensitive token tests: ``last`` (last line has it), ``any``, ``absent``."""
    text = strip_line_breaks(F.coalesce(output, F.lit("")))
    if mode == "last":
        return last_line(text).contains(token)
    if mode == "any":
        return text.contains(token)
    if mode == "absent":
        return ~text.contains(token)
    raise ValueError(f"unknown mode {mode}")


def classify_command_results(captures: DataFrame) -> DataFrame:
    """Acknowledged or not, per recorded controller reply (all captures, copies once)."""
    replies = (captures.filter(F.col("kind").isin("command_reply", "setting_get"))
               .select("capture_id", "host", "kind", "output").dropDuplicates(["capture_id"]))
    checks = reply_checks(F.col("output"))
    return replies.select("capture_id", "host", "kind", checks["ack"].alias("ack"),
                          checks["submit"].alias("submit"))
