"""Firmware configuration profiles: XML documents as attribute rows and back.

A profile is an ISO-8859-1 XML export: ``SystemConfiguration`` holding
``Component[@FQDD]`` elements (nested under RAID controllers) that hold
``Attribute[@Name]`` elements. Components nest to any depth, which a fixed
``from_xml`` schema cannot follow, so each document is flattened by a small
parser running inside ``mapInArrow`` tasks; everything after that is
DataFrame work. Rebuilding documents groups one document's rows per task.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.functions.shipping import ship_by_value

ship_by_value(__name__)

ATTRIBUTE_ROW_SCHEMA = ("profile string, exported_at timestamp, host string, ok boolean, "
                        "error string, component_path array<string>, fqdd string, pos int, "
                        "name string, value string")
ATTRIBUTE_COLUMNS = ("profile", "exported_at", "component_path", "fqdd", "pos", "name", "value")
#: Columns that the parser makes of a document.
PARSED_TYPES = {"ok": pa.bool_(), "error": pa.string(), "component_path": pa.list_(pa.string()),
                "fqdd": pa.string(), "pos": pa.int32(), "name": pa.string(), "value": pa.string()}
#: Attribute rows that a task holds at once, besides those of one document.
ROWS_AT_ONCE = 5000


USERS_COMPONENT = "iDRAC.Embedded.1"
LIFECYCLE_COMPONENT = "LifecycleController.Embedded.1"
RAID_RESET = "RAIDresetConfig"
VNC_ENABLE = "VNCServer.1#Enable"
EMPTY_PROFILE = "<SystemConfiguration>\n</SystemConfiguration>\n"

# Enrolment security baseline: (component FQDD, attribute, expected read-back value).
SECURITY_BASELINE = (
    ("iDRAC.Embedded.1", "LocalSecurity.1#LocalConfig", "Enabled"),
    ("iDRAC.Embedded.1", "LocalSecurity.1#PrebootConfig", "Enabled"),
    ("iDRAC.Embedded.1", "OS-BMC.1#AdminState", "Disabled"),
    ("iDRAC.Embedded.1", "VNCServer.1#Enable", "Enabled"),
    ("iDRAC.Embedded.1", "VNCServer.1#Port", "5901"),
    ("iDRAC.Embedded.1", "VNCServer.1#Timeout", "300"),
    ("iDRAC.Embedded.1", "VNCServer.1#SSLEncryptionBitLength", "Disabled"),
    ("iDRAC.Embedded.1", "IPMILan.1#Enable", "Enabled"),
    ("iDRAC.Embedded.1", "IPMILan.1#PrivLimit", "Operator"),
    ("LifecycleController.Embedded.1", "LCAttributes.1#LifecycleControllerState", "Disabled"),
    ("iDRAC.Embedded.1", "Users.3#UserName", "bms-operator"),
    ("iDRAC.Embedded.1", "Users.4#UserName", "bms-admin"),
    ("iDRAC.Embedded.1", "Users.5#UserName", "bms-monitor"),
    ("iDRAC.Embedded.1", "Users.3#Privilege", "0x1f3"),
    ("iDRAC.Embedded.1", "Users.4#Privilege", "0x1ff"),
    ("iDRAC.Embedded.1", "Users.5#Privilege", "0x001"),
    ("iDRAC.Embedded.1", "Users.3#IpmiLanPrivilege", "15"),
    ("iDRAC.Embedded.1", "Users.4#IpmiLanPrivilege", "15"),
    ("iDRAC.Embedded.1", "Users.5#IpmiLanPrivilege", "3"),
)

# Controller accounts written at enrolment: role, user index, Privilege, IpmiLanPrivilege.
ACCOUNT_ROLES = (("operator", 3, "0x1f3", "15"), ("admin", 4, "0x1ff", "15"),
                 ("monitor", 5, "0x001", "3"))
# Settings every account gets.
ACCOUNT_FIXED = (("Enable", "1"), ("IpmiSerialPrivilege", "15"), ("SolEnable", "0"),
                 ("SNMPv3Enable", "0"), ("SNMPv3AuthenticationType", "2"),
                 ("SNMPv3PrivacyType", "2"))


# ----------------------------------------------------------------- parsing

def _flatten(content: bytes | None) -> list[tuple]:
    """Attribute rows of one document, or one error row when it does not parse."""
    try:
        root = ET.fromstring(bytes(content).decode("iso-8859-1"))
    except (ET.ParseError, TypeError, ValueError) as exc:
        return [(False, str(exc), None, None, None, None, None)]
    rows: list[tuple] = []

    def walk(elem, path: list[str]) -> None:
        pos = 0
        for child in elem:
            if child.tag == "Attribute":
                pos += 1
                rows.append((True, None, path, path[-1] if path else None, pos,
                             child.get("Name"), child.text if child.text != "" else None))
        for child in elem:
            if child.tag == "Component":
                inner = path + [child.get("FQDD")]
                before = len(rows)
                walk(child, inner)
                has_attr = any(c.tag == "Attribute" for c in child)
                if not has_attr:
                    rows.insert(before, (True, None, inner, inner[-1], None, None, None))

    walk(root, [])
    if not rows:
        rows.append((True, None, None, None, None, None, None))
    return rows


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the documents, passed on as soon as there are :data:`ROWS_AT_ONCE`.

    A document gives some hundred times as many rows, so those of a whole batch would not fit.
    """
    for docs in batches:
        # Document number of each row, and the row.
        of: list[int] = []
        rows: list[tuple] = []
        for number, content in enumerate(docs.column("content")):
            found = _flatten(content.as_py())
            of += [number] * len(found)
            rows += found
            if len(rows) >= ROWS_AT_ONCE or number == docs.num_rows - 1:
                keys = docs.select(["profile", "exported_at", "host"]).take(pa.array(of, pa.int64()))
                made = [pa.array(c, kind) for c, kind in zip(zip(*rows), PARSED_TYPES.values())]
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, *made], names=[*keys.schema.names, *PARSED_TYPES])
                of, rows = [], []


def parse_profiles(docs: DataFrame) -> DataFrame:
    """Flatten every document into attribute rows plus an ``ok`` flag per row.

    Documents that do not parse give one row with ``ok`` false and the
    parser error; a well-formed document without attributes gives one row
    with NULL attribute columns.
    """
    return docs.select("profile", "exported_at", "host", "content") \
        .mapInArrow(_parse_batches, ATTRIBUTE_ROW_SCHEMA)


def ingest_profiles(docs: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Attribute rows of every well-formed profile; malformed ones optionally quarantined.

    With ``quarantine_path`` the parse result is written once (so the
    parser runs once per document) and the malformed documents' profile and
    export time are written beside it.
    """
    parsed = parse_profiles(docs)
    if quarantine_path is not None:
        spark = docs.sparkSession
        parsed.write.mode("errorifexists").parquet(f"{quarantine_path}/parsed")
        parsed = spark.read.parquet(f"{quarantine_path}/parsed")
        (parsed.filter(~F.col("ok")).select("profile", "exported_at", "host", "error")
         .write.mode("errorifexists").parquet(f"{quarantine_path}/quarantine"))
    return (parsed.filter(F.col("ok") & F.col("component_path").isNotNull())
            .select(*ATTRIBUTE_COLUMNS))


# ---------------------------------------------------------------- writing

def _xml_text(text: str) -> str:
    """Escaped text; line ends and letters beyond ISO-8859-1 become character references."""
    return escape(text, {"\r": "&#13;"}).encode("latin-1", "xmlcharrefreplace").decode("latin-1")


def _xml_attribute(name: str, text: str | None) -> str:
    """`` name="text"``, or nothing for an attribute that the element lacks."""
    if text is None:
        return ""
    return f" {name}=" + quoteattr(text).encode("latin-1", "xmlcharrefreplace").decode("latin-1")


def _build_document(rows: pd.DataFrame) -> str:
    tree: dict = {}
    for rec in rows.itertuples(index=False):
        node = tree
        for fqdd in rec.component_path:
            node = node.setdefault(("C", fqdd), {})
        if not pd.isna(rec.pos):
            node.setdefault(("A",), []).append((int(rec.pos), rec.name, rec.value))
    out: list[str] = ["<SystemConfiguration>\n"]

    def emit(node: dict, indent: str) -> None:
        for _, name, value in sorted(node.get(("A",), []), key=lambda a: a[0]):
            text = "" if value is None else _xml_text(value)
            out.append(f"{indent}<Attribute{_xml_attribute('Name', name)}>{text}</Attribute>\n")
        for key, child in node.items():
            if key[0] == "C":
                out.append(f"{indent}<Component{_xml_attribute('FQDD', key[1])}>\n")
                emit(child, indent + "  ")
                out.append(f"{indent}</Component>\n")

    emit(tree, "  ")
    out.append("</SystemConfiguration>\n")
    return "".join(out)


def _write_group(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"profile": [pdf["profile"].iloc[0]],
                         "exported_at": [pdf["exported_at"].iloc[0]],
                         "xml": [_build_document(pdf)]})


def write_profiles(attributes: DataFrame) -> DataFrame:
    """One XML document per (profile, exported_at) rebuilt from attribute rows.

    Each group is one document's rows, so its size is bounded by the
    document. Comments are not kept; attributes follow ``pos`` order.
    """
    return (attributes.select(*ATTRIBUTE_COLUMNS)
            .groupBy("profile", "exported_at")
            .applyInPandas(_write_group, "profile string, exported_at timestamp, xml string"))


def xml_to_docs(written: DataFrame) -> DataFrame:
    """Written documents as ``profile_docs``-shaped rows (content in ISO-8859-1)."""
    return written.select("profile", F.lit(None).cast("string").alias("host"), "exported_at",
                          F.encode("xml", "ISO-8859-1").alias("content"))


# ---------------------------------------------------------------- editing

def sanitize_profiles(attributes: DataFrame) -> DataFrame:
    """Prepare profiles for re-import; applying it twice equals applying it once.

    (1) drop ``Users.*`` attributes held directly by iDRAC.Embedded.1;
    (2) in each RAID component that directly holds RAIDresetConfig, set that
    attribute to True and drop every other row inside the component, nested
    ones included; (3) set VNCServer.1#Enable to Disabled. Nothing is
    inserted. Reset components are collected per document (a handful per
    document) and joined back on the document key.
    """
    doc = ["profile", "exported_at"]
    rows = attributes.filter(~(F.col("fqdd").eqNullSafe(USERS_COMPONENT)
                               & F.coalesce(F.col("name").startswith("Users."), F.lit(False))))
    resets = (attributes.filter(F.col("fqdd").startswith("RAID.") & (F.col("name") == RAID_RESET))
              .groupBy(*doc).agg(F.collect_set("component_path").alias("_all"))
              # A reset component inside another one goes with the rest of the outer one.
              .select(*doc, F.filter("_all", lambda p: ~F.exists("_all", lambda q: (
                  (F.size(q) < F.size(p)) & (F.slice(p, 1, F.size(q)) == q)))).alias("_resets")))
    marked = rows.join(resets, doc, "left")
    inside = F.coalesce(F.exists(
        F.coalesce(F.col("_resets"), F.array().cast("array<array<string>>")),
        lambda p: (F.size(F.col("component_path")) >= F.size(p))
        & (F.slice(F.col("component_path"), 1, F.size(p)) == p)), F.lit(False))
    is_reset_row = F.coalesce(F.exists(
        F.coalesce(F.col("_resets"), F.array().cast("array<array<string>>")),
        lambda p: F.col("component_path") == p), F.lit(False)) & (F.col("name") == RAID_RESET)
    kept = marked.filter(~inside | is_reset_row)
    value = (F.when(is_reset_row, F.lit("True"))
             .when(F.col("name") == VNC_ENABLE, F.lit("Disabled"))
             .otherwise(F.col("value")))
    return kept.select("profile", "exported_at", "component_path", "fqdd", "pos", "name",
                       value.alias("value"))


def profile_drift(attributes: DataFrame) -> DataFrame:
    """Settings added, removed or changed between each profile's first and latest export."""
    named = attributes.filter(F.col("name").isNotNull())
    bounds = (named.groupBy("profile")
              .agg(F.min("exported_at").alias("_first"), F.max("exported_at").alias("_last"))
              .filter(F.col("_first") < F.col("_last")))
    scoped = named.join(bounds, "profile")
    key = ["profile", "component_path", "name"]

    def side(ts_col: str, value_name: str) -> DataFrame:
        return (scoped.filter(F.col("exported_at") == F.col(ts_col))
                .groupBy(*key).agg(F.min_by("value", "pos").alias(value_name),
                                   F.lit(True).alias(f"_{value_name}")))

    both = side("_first", "expected").join(side("_last", "actual"), key, "full_outer")
    change = (F.when(F.col("_expected").isNull(), F.lit("added"))
              .when(F.col("_actual").isNull(), F.lit("removed"))
              .when(~F.col("expected").eqNullSafe(F.col("actual")), F.lit("changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("profile", "component_path", "name", "expected", "actual", "change"))


def latest_profile_per_host(parsed: DataFrame) -> DataFrame:
    """Attribute rows of each host's latest well-formed export."""
    good = parsed.filter(F.col("ok"))
    latest = good.groupBy("host").agg(F.max("exported_at").alias("exported_at"))
    return good.join(latest, ["host", "exported_at"], "left_semi")


def checked_settings(parsed: DataFrame) -> DataFrame:
    """Baseline settings found in each host's latest well-formed profile, with expected values.

    The baseline is a fixed 19-row table, so broadcasting it is bounded.
    """
    baseline = parsed.sparkSession.createDataFrame(
        list(SECURITY_BASELINE), "fqdd string, name string, expected string")
    return (latest_profile_per_host(parsed).filter(F.col("name").isNotNull())
            .join(F.broadcast(baseline), ["fqdd", "name"])
            .groupBy("host", "fqdd", "name")
            .agg(F.min_by("value", F.struct("exported_at", "pos")).alias("value"),
                 F.first("expected").alias("expected")))


def audit_settings(parsed: DataFrame) -> DataFrame:
    """Each server's latest profile against the enrolment security baseline."""
    hosts = parsed.filter("ok").select("host").distinct()
    per_host = checked_settings(parsed).groupBy("host").agg(
        F.count(F.lit(1)).alias("_present"),
        F.count_if(~F.col("value").eqNullSafe(F.col("expected"))).alias("_mismatched"))
    checked = len(SECURITY_BASELINE)
    return (hosts.join(per_host, "host", "left")
            .select("host", F.lit(checked).alias("checked"),
                    F.coalesce("_mismatched", F.lit(0)).cast("int").alias("mismatched"),
                    (F.lit(checked) - F.coalesce("_present", F.lit(0))).cast("int").alias("missing"))
            .withColumn("compliant", (F.col("mismatched") == 0) & (F.col("missing") == 0)))


#: How controllers take values that their profiles spell out.
WRITTEN_VALUES = {"Enabled": "1", "Disabled": "0", "Operator": "3"}
LIFECYCLE_SETTING = "LifecycleController.LCAttributes.LifecycleControllerState"


def repair_server_settings(parsed: DataFrame, out_dir: str) -> DataFrame:
    """The controller commands that bring each server back to the security baseline.

    Settings that differ or are absent in a server's latest profile are set again, one command
    each, numbered from 1. The console must never be on together with the lifecycle controller,
    so that one is switched off first. ``out_dir`` gets one folder per server with one file, its
    commands in order.
    """
    baseline = parsed.sparkSession.createDataFrame(
        [(f, n, WRITTEN_VALUES.get(v, v)) for f, n, v in SECURITY_BASELINE],
        "fqdd string, name string, written string")
    # "Group.1#Name" is written Group.Name; only users keep their number.
    setting = F.concat_ws(
        ".", F.substring_index("fqdd", ".", 1), F.when(
            F.col("name").startswith("Users."), F.substring_index("name", "#", 1))
        .otherwise(F.substring_index("name", ".", 1)), F.substring_index("name", "#", -1))
    sound = checked_settings(parsed).filter("value = expected").select("host", "fqdd", "name")
    wrong = (parsed.filter("ok").select("host").distinct().crossJoin(F.broadcast(baseline))
             .join(sound, ["host", "fqdd", "name"], "left_anti")
             .select("host", setting.alias("setting"), "written"))
    order = Window.partitionBy("host").orderBy(F.col("setting") != LIFECYCLE_SETTING, "setting")
    commands = wrong.select("host", F.row_number().over(order).cast("int").alias("step"),
                            F.concat_ws(" ", F.lit("racadm set"), "setting", "written")
                            .alias("command"))
    commands.write.parquet(f"{out_dir}/commands")
    commands = parsed.sparkSession.read.parquet(f"{out_dir}/commands")
    (commands.repartition("host").sortWithinPartitions("host", "step").select("host", "command")
     .write.partitionBy("host").text(f"{out_dir}/files"))
    return commands


def prepare_restores(names: DataFrame, docs: DataFrame, out_dir: str) -> DataFrame:
    """The import document of every server, cleaned from its earliest well-formed export.

    ``names``: host and profile. Status is ready, unreadable (exports exist, none parses) or
    missing. The content's digest stands in for the host column, which tells exports of one
    profile and time apart. Each document is parsed once, into ``out_dir``; the documents to
    import are written there too, and the exports stay as they are.
    """
    spark = docs.sparkSession
    exports = (docs.join(names.select("profile"), "profile", "left_semi")
               .select("profile", "exported_at", F.sha2("content", 256).alias("host"), "content")
               .dropDuplicates(["profile", "exported_at", "host"]))
    parse_profiles(exports).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    sources = parsed.groupBy("profile").agg(
        F.min(F.when(F.col("ok"), F.struct("exported_at", "host"))).alias("source"))
    chosen = sources.select("profile", "source.exported_at", "source.host")
    rows = (parsed.join(chosen, ["profile", "exported_at", "host"], "left_semi")
            .filter("component_path IS NOT NULL").select(*ATTRIBUTE_COLUMNS))
    written = write_profiles(sanitize_profiles(rows)).select("profile", "xml")
    status = (F.when(F.col("source").isNotNull(), "ready")
              .when(F.col("known"), "unreadable").otherwise("missing"))
    plan = (names.select("host", "profile")
            .join(sources.withColumn("known", F.lit(True)), "profile", "left")
            .join(written, "profile", "left")
            .select("host", "profile", status.alias("status"),
                    F.col("source.exported_at").alias("exported_at"),
                    # A source without attributes gives a document without components.
                    F.when(F.col("source").isNotNull(), F.coalesce("xml", F.lit(EMPTY_PROFILE)))
                    .alias("xml")))
    plan.write.parquet(f"{out_dir}/restores")
    restores = spark.read.parquet(f"{out_dir}/restores")
    (restores.filter("status = 'ready'").select("host", "profile", F.encode("xml", "ISO-8859-1")
                                                .alias("content"))
     .write.parquet(f"{out_dir}/imports"))
    return restores


def account_template(spark) -> DataFrame:
    """The 30 (role, attribute, value) settings of the three controller accounts."""
    rows = []
    for role, index, privilege, lan in ACCOUNT_ROLES:
        values = [("UserName", f"bms-{role}"), ("Password", None), ("Privilege", privilege),
                  ("IpmiLanPrivilege", lan), *ACCOUNT_FIXED]
        rows += [(role, f"iDRAC.Users.{index}.{name}", value) for name, value in values]
    return spark.createDataFrame(rows, "role string, attribute string, value string")


def plan_accounts(servers: DataFrame) -> DataFrame:
    """Controller account settings to write on every server (30 rows each).

    Passwords stay NULL: secrets are supplied by the writer, never stored.
    """
    template = account_template(servers.sparkSession)
    return (servers.select("host").distinct().crossJoin(F.broadcast(template))
            .select("host", "attribute", "value"))
