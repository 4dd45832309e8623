"""Hypervisor and controller inventory from recorded command output.

Each job reads the latest capture of one kind per target. Lines that match
a rule are numbered within their own capture by filtering the capture's
line array and exploding it, so numbering never needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackline.functions import settings as S
from rackline.functions.text import split_ws, url_decode_keep_plus, ws_field
from rackline.sources.captures import latest_line_arrays, latest_lines, line_arrays

# Times in names are UTC; an offset is added to the text, so the session's zone plays no part.
SNAPSHOT_NAME_FORMAT = "'Snap-'yyyy-MM-dd-HH'h'-mm'min'-ss'sec'xxx"
BACKUP_NAME_PATTERN = r"\Avzdump-qemu-\d+-(\d{4}_\d{2}_\d{2}-\d{2}_\d{2}_\d{2})\."
BACKUP_TIME_FORMAT = "yyyy_MM_dd-HH_mm_ssxxx"
GATEWAY_PREFIX = "PAGW-"
MAX_NIC_INDEX = 31


def _matching(arrays: DataFrame, keep: Callable[[Column], Column], *cols: str) -> DataFrame:
    """Explode the lines of each capture that satisfy ``keep``.

    ``pos`` numbers the kept lines from 1 within their capture; ``line_no``
    is the line's own number.
    """
    indexed = F.transform(F.col("lines"), lambda line, i: F.struct(
        (i + 1).alias("line_no"), line.alias("line")))
    kept = F.filter(indexed, lambda e: keep(e["line"]))
    return (arrays.select(*cols, F.posexplode(kept).alias("_p", "_e"))
            .select(*cols, (F.col("_p") + 1).cast("int").alias("pos"),
                    F.col("_e.line_no").alias("line_no"), F.col("_e.line").alias("line")))


def _utc_time(text: Column, pattern: str) -> Column:
    """The time that a name gives in UTC; NULL when it does not fit the pattern."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern))


def _text_after_first(line: Column, sep: str) -> Column:
    """Text after the first ``sep``; the whole line when ``sep`` is absent, as ``cut`` does."""
    pos = F.instr(line, sep)
    return F.when(pos > 0, line.substr(pos + len(sep), F.length(line))).otherwise(line)


# ------------------------------------------------------------ controllers

def profile_names(captures: DataFrame) -> DataFrame:
    """Profile file name per controller from the first ``MAC Address`` line of its sysinfo."""
    mac_lines = _matching(latest_line_arrays(captures, "sysinfo"),
                          lambda l: l.startswith("MAC Address"), "host")
    first = mac_lines.groupBy("host").agg(F.min(F.struct("pos", "line")).alias("_f"))
    mac = F.upper(F.translate(
        F.regexp_replace(_text_after_first(F.col("_f.line"), "="), r"\A\s+|\s+\z", ""), ":", "-"))
    return first.select("host", mac.alias("mac")).select(
        "host", "mac", F.concat(F.lit("idrac-"), F.col("mac"), F.lit(".xml")).alias("profile"))


def mounted_images(captures: DataFrame) -> DataFrame:
    """The image file each controller has mounted as virtual media, or ``(none)``."""
    arrays = latest_line_arrays(captures, "remote_image")
    share = F.filter(F.col("lines"), lambda l: l.contains("ShareName"))
    first = F.try_element_at(share, F.lit(1))
    field = F.try_element_at(F.split(first, " ", -1), F.lit(2))
    image = F.substring_index(field, "/", -1)
    per_capture = arrays.select("host", "ts", "capture_id",
                                F.when(F.coalesce(image, F.lit("")) == "", F.lit("(none)"))
                                .otherwise(image).alias("image"))
    return (per_capture.groupBy("host")
            .agg(F.max_by("image", F.struct("ts", "capture_id")).alias("image")))


# ------------------------------------------------------------- hypervisors

def describe_vms(captures: DataFrame) -> DataFrame:
    """Name and URL-decoded description of each VM from its latest configuration."""
    arrays = latest_line_arrays(captures, "vm_config")

    def first_value(prefix: str) -> Column:
        hit = F.try_element_at(F.filter(F.col("lines"), lambda l: l.startswith(prefix)), F.lit(1))
        second = F.when(hit.isNotNull(), F.coalesce(
            F.try_element_at(F.split(hit, ":", -1), F.lit(2)), F.lit("")))
        return F.regexp_replace(second, r"\A ", "")

    name = first_value("name:")
    description = url_decode_keep_plus(first_value("description:"))
    per_capture = arrays.select("host", "vm_id", "ts", "capture_id", name.alias("name"),
                                description.alias("description"))
    return (per_capture.groupBy("host", "vm_id").agg(
        F.max_by(F.struct("name", "description"), F.struct("ts", "capture_id")).alias("_v"))
        .select("host", "vm_id", F.col("_v.name").alias("name"),
                F.col("_v.description").alias("description"),
                (F.coalesce(F.col("_v.name"), F.lit("")) != "").alias("found")))


def list_optical_drives(captures: DataFrame) -> DataFrame:
    """Optical drives of each VM: device and media of lines containing ``media=cdrom``."""
    rows = _matching(latest_line_arrays(captures, "vm_config"),
                     lambda l: l.contains("media=cdrom"), "host", "vm_id")
    cut = F.substring_index(F.col("line"), ",", 1)
    word = F.substring_index(cut, " ", 1)
    device = F.regexp_replace(word, r":\z", "")
    media = F.when(F.instr(cut, " ") > 0, cut.substr(F.length(word) + 2, F.length(cut))) \
        .otherwise(F.lit(""))
    return rows.select("host", "vm_id", "pos", device.alias("device"), media.alias("media"))


def list_snapshots(captures: DataFrame) -> DataFrame:
    """Tool-made snapshots (names with ``Snap-``) and the UTC time in their names."""
    rows = _matching(latest_line_arrays(captures, "snapshot_list"),
                     lambda l: l.contains("Snap-"), "host", "vm_id")
    name = ws_field(F.col("line"), 2)
    return rows.select("host", "vm_id", "pos", name.alias("name"),
                       _utc_time(name, SNAPSHOT_NAME_FORMAT).alias("taken_at"))


def list_vms(captures: DataFrame) -> DataFrame:
    """One row per VM in each hypervisor's latest VM list (header and blank lines skipped).

    A repeated vm_id keeps its first line; the choice is a grouped ``min``.
    """
    rows = _matching(latest_line_arrays(captures, "vm_list"),
                     lambda l: F.trim(l) != "", "host")
    rows = rows.filter(F.col("line_no") > 1)
    words = split_ws(F.col("line"))
    parsed = rows.select(
        "host", "line_no",
        F.try_element_at(words, F.lit(1)).try_cast("long").alias("vm_id"),
        F.try_element_at(words, F.lit(2)).alias("name"),
        F.try_element_at(words, F.lit(3)).alias("status"),
        F.try_element_at(words, F.lit(4)).try_cast("long").alias("memory_mb"),
    ).filter(F.col("vm_id").isNotNull())
    return (parsed.groupBy("host", "vm_id")
            .agg(F.min(F.struct("line_no", "name", "status", "memory_mb")).alias("_f"))
            .select("host", "vm_id", F.col("_f.name").alias("name"),
                    F.col("_f.status").alias("status"), F.col("_f.memory_mb").alias("memory_mb")))


def list_vm_nics(captures: DataFrame) -> DataFrame:
    """Network interfaces of each VM: model, MAC, bridge and VLAN tag."""
    rows = _matching(latest_line_arrays(captures, "vm_config"),
                     lambda l: l.rlike(r"\Anet\d+:"), "host", "vm_id")
    nic = F.substring_index(F.col("line"), ":", 1)
    rest = F.regexp_replace(_text_after_first(F.col("line"), ":"), r"\A\s+|\s+\z", "")
    items = F.split(rest, ",", -1)
    first = F.element_at(items, 1)

    def item(key: str) -> Column:
        hit = F.try_element_at(F.filter(items, lambda x: x.startswith(key + "=")), F.lit(1))
        return hit.substr(F.lit(len(key) + 2), F.length(hit))

    return rows.select(
        "host", "vm_id", nic.alias("nic"),
        F.substring_index(first, "=", 1).alias("model"),
        F.upper(F.when(F.instr(first, "=") > 0, _text_after_first(first, "="))).alias("mac"),
        item("bridge").alias("bridge"),
        item("tag").try_cast("int").alias("tag"),
    )


def nic_usage(captures: DataFrame) -> DataFrame:
    """Indexes of the ``net<i>`` interfaces each VM's latest configuration uses."""
    rows = _matching(latest_line_arrays(captures, "vm_config"),
                     lambda l: l.rlike(r"\Anet\d+:"), "host", "vm_id")
    return rows.select("host", "vm_id",
                       F.regexp_extract("line", r"\Anet(\d+):", 1).try_cast("int").alias("index"))


def _join_vm(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on host and vm_id, where a missing vm_id equals another missing one."""
    right = right.withColumnsRenamed({"host": "_host", "vm_id": "_vm_id"})
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("vm_id").eqNullSafe(F.col("_vm_id"))
    return left.join(right, same, "left").drop("_host", "_vm_id")


def allocate_nics(usage: DataFrame, requests: DataFrame, max_index: int = MAX_NIC_INDEX) -> DataFrame:
    """Give the k-th NIC request of a VM its k-th lowest unused index in 0..max_index.

    ``usage``: host, vm_id, index. ``requests``: host, vm_id, request_no.
    The used set per VM is at most ``max_index + 1`` values.
    """
    used = usage.groupBy("host", "vm_id").agg(F.collect_set("index").alias("_used"))
    w = Window.partitionBy("host", "vm_id").orderBy("request_no")
    free = F.array_except(F.sequence(F.lit(0), F.lit(max_index)),
                          F.coalesce(F.col("_used"), F.array().cast("array<int>")))
    index = F.try_element_at(F.array_sort(free), F.col("_k"))
    return (_join_vm(requests.withColumn("_k", F.row_number().over(w)), used)
            .select("host", "vm_id", F.col("request_no").cast("int").alias("request_no"),
                    F.when(index.isNotNull(), F.concat(F.lit("net"), index.cast("string")))
                    .alias("nic")))


def backup_stores(captures: DataFrame) -> DataFrame:
    """Each hypervisor's configured backup store (first ``storage:`` line)."""
    arrays = latest_line_arrays(captures, "backup_conf")
    hit = F.try_element_at(F.filter(F.col("lines"), lambda l: l.startswith("storage:")), F.lit(1))
    store = F.regexp_replace(hit.substr(F.lit(9), F.length(hit)), r"\A\s+|\s+\z", "")
    per_capture = arrays.select("host", "ts", "capture_id", store.alias("storage"))
    return (per_capture.filter(F.col("storage").isNotNull()).groupBy("host")
            .agg(F.max_by("storage", F.struct("ts", "capture_id")).alias("storage")))


def list_backups(captures: DataFrame) -> DataFrame:
    """VM backups held in each hypervisor's configured backup store."""
    stores = backup_stores(captures)
    volumes = latest_line_arrays(captures, "volume_list").join(stores, ["host", "storage"])
    rows = _matching(volumes, lambda l: l.contains("vzdump-qemu"), "host", "storage")
    words = split_ws(F.col("line"))
    first = F.element_at(words, 1)
    return rows.select(
        "host", "storage",
        F.element_at(words, -1).try_cast("long").alias("vm_id"),
        "pos",
        F.substring_index(first, "/", 1).alias("prefix"),
        F.when(F.instr(first, "/") > 0, _text_after_first(first, "/")).otherwise(first).alias("name"),
    )


def backup_prefixes(backups: DataFrame) -> DataFrame:
    """Collapse adjacent equal prefixes of each VM's backups (in pos order) into runs."""
    w = Window.partitionBy("host", "vm_id").orderBy("pos")
    starts = backups.withColumn(
        "_start", F.when(F.lag("prefix").over(w).eqNullSafe(F.col("prefix")), 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return runs.groupBy("host", "vm_id", "run").agg(
        F.first("prefix").alias("prefix"), F.count(F.lit(1)).alias("n"))


def backup_retention(backups: DataFrame, keep: int = 2) -> DataFrame:
    """Rank each VM's backups in a store newest first and mark the newest ``keep``.

    Nothing is deleted; the ``keep`` column only marks what a retention run
    would leave.
    """
    stamp = F.regexp_extract("name", BACKUP_NAME_PATTERN, 1)
    timed = backups.withColumn(
        "taken_at", _utc_time(stamp, BACKUP_TIME_FORMAT))
    w = Window.partitionBy("host", "storage", "vm_id").orderBy(
        F.col("taken_at").desc_nulls_last(), F.col("name").asc())
    ranked = timed.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("host", "storage", "vm_id", "name", "taken_at", "rank",
                         (F.col("rank") <= keep).alias("keep"))


def list_host_images(captures: DataFrame) -> DataFrame:
    """ISO images a VM on each hypervisor can mount, ``none`` first.

    Stores come from the active lines of the latest storage status, in line
    order; each store's volumes are numbered within their own capture, and a
    small per-(host, store) count table gives each store its offset.
    """
    status = _matching(latest_line_arrays(captures, "storage_status"),
                       lambda l: F.lit(True), "host")
    stores = (status.filter(F.col("line_no") > 1)
              .filter(ws_field(F.col("line"), 3) == "active")
              .select("host", ws_field(F.col("line"), 1).alias("storage"),
                      F.col("line_no").alias("_store_no")))
    hosts = status.select("host").distinct()
    volumes = latest_line_arrays(captures, "volume_list").join(stores, ["host", "storage"])
    isos = volumes.select(
        "host", "storage", "_store_no",
        F.transform(F.filter(F.col("lines"),
                             lambda l: ~l.contains("Volid") & l.contains(":iso/")),
                    lambda l: F.element_at(split_ws(l), 1)).alias("_vols"))
    w = Window.partitionBy("host").orderBy("_store_no", "storage")
    offsets = isos.withColumn(
        "_offset", F.coalesce(F.sum(F.size("_vols")).over(
            w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    listed = offsets.select("host", "_offset", F.posexplode("_vols").alias("_i", "volume")) \
        .select("host", (F.col("_offset") + F.col("_i") + 2).cast("int").alias("pos"), "volume")
    none = hosts.select("host", F.lit(1).alias("pos"), F.lit("none").alias("volume"))
    return none.unionByName(listed)


def find_gateway_vms(project_slot_rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Each project's gateway VM, named exactly ``PAGW-<project>``, on the host its slot names."""
    projects = project_slot_rows.select(
        "group_id", "project", S.first_setting(F.col("environment"), "PAGW_HOST").alias("host"))
    rows = _matching(latest_line_arrays(captures, "vm_list"), lambda l: F.lit(True), "host")
    listed = (rows.filter(F.col("line_no") > 1)
              .select("host", ws_field(F.col("line"), 1).try_cast("long").alias("vm_id"),
                      ws_field(F.col("line"), 2).alias("vm_name"))
              .filter(F.col("vm_id").isNotNull() & F.col("vm_name").startswith(GATEWAY_PREFIX))
              .groupBy("host", "vm_name").agg(F.min("vm_id").alias("vm_id")))
    wanted = projects.withColumn("vm_name", F.concat(F.lit(GATEWAY_PREFIX), F.col("project")))
    return (wanted.join(listed, ["host", "vm_name"], "left")
            .select("group_id", "project", "host", "vm_id"))


def scan_image_library(captures: DataFrame) -> DataFrame:
    """Bootable images per library: top-level, visible ``*.iso`` names (case-sensitive)."""
    rows = latest_lines(captures, "volume_list")
    first = ws_field(F.col("line"), 1)
    files = rows.select("host", F.regexp_extract(first, r"\A([^:/\s]+):iso/(.+)\z", 1).alias("store"),
                        F.regexp_extract(first, r"\A([^:/\s]+):iso/(.+)\z", 2).alias("name")) \
        .filter(F.col("store") != "")
    return image_files(files.select(F.concat_ws("/", "host", "store").alias("library"), "name"))


def bootable_image(name: Column) -> Column:
    """Top-level, visible names ending in ``.iso`` (case-sensitive)."""
    return name.endswith(".iso") & ~name.contains("/") & ~name.startswith(".")


def image_files(files: DataFrame) -> DataFrame:
    """Keep top-level regular ``*.iso`` names; flag names with spaces (which mounts reject)."""
    return (files.filter(bootable_image(F.col("name"))).select("library", "name").distinct()
            .withColumn("has_space", F.col("name").contains(" ")))


def vms_without_backups(vms: DataFrame, backups: DataFrame, stores: DataFrame) -> DataFrame:
    """VMs on a hypervisor with no backup in its configured store."""
    covered = backups.select("host", "vm_id").filter(F.col("vm_id").isNotNull()).distinct()
    has_store = stores.select("host").distinct().withColumn("has_store", F.lit(True))
    return (vms.join(covered, ["host", "vm_id"], "left_anti")
            .join(has_store, "host", "left")
            .select("host", "vm_id", "name",
                    F.coalesce("has_store", F.lit(False)).alias("has_store")))


def vm_inventory(described: DataFrame, drives: DataFrame, snapshots: DataFrame,
                 retention: DataFrame) -> DataFrame:
    """One row per VM: configured name, optical drives, snapshots and newest backup."""
    d = drives.groupBy("host", "vm_id").agg(F.count(F.lit(1)).alias("drives"))
    s = snapshots.groupBy("host", "vm_id").agg(F.count(F.lit(1)).alias("snapshots"))
    b = retention.groupBy("host", "vm_id").agg(F.max("taken_at").alias("last_backup"))
    return (_join_vm(_join_vm(_join_vm(described.select("host", "vm_id", "name"), d), s), b)
            .select("host", "vm_id", "name",
                    F.coalesce("drives", F.lit(0)).cast("long").alias("drives"),
                    F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
                    "last_backup"))


def gateway_fleet_reconcile(specs: DataFrame, vms: DataFrame) -> DataFrame:
    """Compare wanted gateways with gateway VMs found: ok, misplaced, missing, unexpected."""
    desired = specs.groupBy("vm_name").agg(
        F.min_by("host", "group_id").alias("desired_host"), F.lit(True).alias("wanted"))
    found = (vms.filter(F.col("name").startswith(GATEWAY_PREFIX))
             .groupBy(F.col("name").alias("vm_name"))
             .agg(F.array_sort(F.collect_set("host")).alias("found_hosts")))
    both = desired.join(found, "vm_name", "full_outer")
    hosts = F.coalesce(F.col("found_hosts"), F.array().cast("array<string>"))
    status = (F.when(F.col("wanted").isNull(),
                     F.lit("unexpected"))
              .when(F.size(hosts) == 0, F.lit("missing"))
              .when(F.array_contains(hosts, F.col("desired_host")), F.lit("ok"))
              .otherwise(F.lit("misplaced")))
    return both.select("vm_name", "desired_host", hosts.alias("found_hosts"), status.alias("status"))


def enrol_vm_plan(described: DataFrame) -> DataFrame:
    """Catalog entry plan per VM: group name and console port, or code 1 without a name or id."""
    ok = (F.coalesce(F.col("name"), F.lit("")) != "") & F.col("vm_id").isNotNull()
    return described.select(
        "host", "vm_id",
        F.when(ok, 0).otherwise(1).cast("int").alias("code"),
        F.when(ok, F.format_string("<vm-%d on %s, %s>", F.col("vm_id"), F.col("host"),
                                   F.col("name"))).alias("group_name"),
        F.when(ok, (F.lit(5900) + F.col("vm_id")).cast("int")).alias("vnc_port"),
        F.when(ok, 4).otherwise(0).cast("int").alias("connections"),
        F.when(ok, 17).otherwise(0).cast("int").alias("parameters"),
    )


STALE_AFTER_S = 24 * 3600


def capture_freshness(captures: DataFrame, stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Newest capture of every (host, kind), its age at the newest capture of all, and
    whether that age exceeds ``stale_after_s`` (age in whole seconds, rounded down).

    Both maxima combine map-side; the overall maximum is one row, so
    broadcasting it is bounded.
    """
    latest = captures.groupBy("host", "kind").agg(F.max("ts").alias("latest_ts"))
    newest = captures.agg(F.max("ts").alias("_now"))
    age_us = F.unix_micros("_now") - F.unix_micros("latest_ts")
    return latest.crossJoin(F.broadcast(newest)).select(
        "host", "kind", "latest_ts", F.floor(age_us / 1_000_000).cast("long").alias("age_s"),
        (age_us > stale_after_s * 1_000_000).alias("stale"))


CONFIG_SETTING = r"\A([a-z][a-z0-9_]*): ?(.*)\z"
CHANGE_BUCKET_US = 24 * 3600 * 1_000_000


def vm_config_changes(captures: DataFrame) -> DataFrame:
    """Settings that changed between consecutive readable configurations of each VM.

    A configuration capture is readable when it has at least one ``key:
    value`` line, so error text and empty output are skipped; a key repeated
    in one capture keeps its first value. Consecutive readable captures of a
    VM, in (ts, capture_id) order, are compared key by key: ``added``,
    ``removed`` or ``changed``, with the old and new values. The small
    per-capture headers find their predecessor within a (VM, day) bucket,
    or as the last capture of the VM's previous bucket from a per-bucket
    summary, so a VM captured very often still spreads over tasks; the
    settings meet their predecessor's by a join on (capture pair, key).
    """
    configs = (captures.filter((F.col("kind") == "vm_config") & F.col("vm_id").isNotNull())
               .dropDuplicates(["capture_id"]))
    lines = line_arrays(configs).select("host", "vm_id", "capture_id", "ts",
                                         F.posexplode("lines").alias("_i", "_l"))
    settings = (lines.filter(F.col("_l").rlike(CONFIG_SETTING))
                .select("host", "vm_id", "capture_id", "ts", "_i",
                        F.regexp_extract("_l", CONFIG_SETTING, 1).alias("key"),
                        F.regexp_extract("_l", CONFIG_SETTING, 2).alias("value"))
                .groupBy("host", "vm_id", "capture_id", "ts", "key")
                .agg(F.min_by("value", "_i").alias("value")))
    part = ["host", "vm_id", "_b"]
    w_in = Window.partitionBy(*part).orderBy("ts", "capture_id")
    w_vm = Window.partitionBy("host", "vm_id").orderBy("_b")
    headers = (settings.select("host", "vm_id", "capture_id", "ts").distinct()
               .withColumn("_b", F.floor(F.unix_micros("ts") / CHANGE_BUCKET_US))
               .filter(F.col("_b").isNotNull())
               .withColumn("_prev_in", F.lag("capture_id").over(w_in)))
    last = headers.groupBy(*part).agg(
        F.max_by("capture_id", F.struct("ts", "capture_id")).alias("_last"))
    before = last.select(*part, F.lag("_last").over(w_vm).alias("_prev_bucket"))
    heads = (headers.join(before, part)
             .select("host", "vm_id", "capture_id", "ts",
                     F.coalesce("_prev_in", "_prev_bucket").alias("prev_capture_id"))
             .filter(F.col("prev_capture_id").isNotNull()))
    new = settings.join(heads, ["host", "vm_id", "capture_id", "ts"]).select(
        "host", "vm_id", "capture_id", "ts", "prev_capture_id", "key",
        F.col("value").alias("new_value"))
    old = settings.select("host", "vm_id", F.col("capture_id").alias("prev_capture_id"), "key",
                          F.col("value").alias("old_value")).join(
        heads.select("host", "vm_id", "capture_id", "ts", "prev_capture_id"),
        ["host", "vm_id", "prev_capture_id"])
    both = new.join(old, ["host", "vm_id", "capture_id", "ts", "prev_capture_id", "key"],
                    "full_outer")
    change = (F.when(F.col("old_value").isNull(), F.lit("added"))
              .when(F.col("new_value").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (both.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("host", "vm_id", "capture_id", "ts", "prev_capture_id", "key", "old_value",
                    "new_value", change.alias("change")))
