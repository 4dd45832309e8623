"""Address slots: validation, allocation, lookups and settings.

A slot is one public IPv4 address plus the settings a project gateway
needs to run on it. Projects are the children of the root connection group,
and ``instances`` records which slot each project holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.functions import settings as S
from rackline.functions.ipv4 import ip_to_long, long_to_ip, prefix24
from rackline.functions.text import name_code, name_key, strip_space
from rackline.operators.numbering import dense_number, ordered_scan

# Settings never written back into a slot's settings string.
NOT_ENCODED_KEYS = ("PAGW_PASSWORD", "PAGW_ADDRESS", "PAGW_ADDRESS_RANGE_IN_PRIPS_FORMAT")
PASSWORD_KEY = "PAGW_PASSWORD"
ADDRESS_KEY = "PAGW_ADDRESS"


class MissingDefaultSlot(RuntimeError):
    """The default-slot pointer names no existing slot."""


def validate_project_names(requests: DataFrame) -> DataFrame:
    """Trimmed request name and code: 0 valid, 3 invalid (NULL or empty included)."""
    trimmed = strip_space(F.col("name"))
    return requests.select("request_id", trimmed.alias("name"), name_code(trimmed).alias("code"))


def root_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("parent_id").isNull()).select(F.col("group_id").alias("_root_id"))


def project_groups(groups: DataFrame) -> DataFrame:
    """Groups whose parent is a root group (one with NULL parent)."""
    roots = root_groups(groups)
    return groups.join(roots, groups["parent_id"] == roots["_root_id"], "left_semi")


def free_slots(slots: DataFrame, instances: DataFrame) -> DataFrame:
    """Slots that are not ignored and not held by any instance (anti join)."""
    held = instances.select("slot_id").filter(F.col("slot_id").isNotNull())
    return (slots.filter(~F.col("ignored")).select("slot_id", "ip")
            .join(held, "slot_id", "left_anti"))


def allocate_slots(requests: DataFrame, slots: DataFrame, instances: DataFrame,
                   groups: DataFrame) -> DataFrame:
    """Give each valid, new project name in a batch one free slot.

    Requests with op ``create`` are taken in (submitted_at, request_id)
    order. Code 3: invalid name. Code 2: the name (case-insensitive) belongs
    to an existing project or an earlier valid request, or no free slot is
    left. The k-th accepted request gets the k-th lowest free slot_id.

    First-request-per-name uses a grouped ``min`` (map-side partial
    aggregation, safe when one name dominates) and both sides are numbered
    with :func:`dense_number` so no step funnels the batch into one task.
    """
    trimmed = strip_space(F.col("name"))
    creates = (
        requests.filter(F.col("op") == "create")
        .select("request_id", "submitted_at", trimmed.alias("name"))
        .withColumn("_code", name_code(F.col("name")))
        .withColumn("_key", name_key(F.col("name")))
    )
    existing = (project_groups(groups)
                .select(name_key(strip_space(F.col("name"))).alias("_key"))
                .filter(F.col("_key").isNotNull()).distinct())
    valid = creates.filter(F.col("_code") == 0).select("request_id", "submitted_at", "_key")
    new_names = valid.join(existing, "_key", "left_anti")
    firsts = (new_names.groupBy("_key")
              .agg(F.min(F.struct("submitted_at", "request_id")).alias("_first"))
              .select(F.col("_first.request_id").alias("request_id")))
    candidates = new_names.join(firsts, "request_id", "left_semi")
    ranked = dense_number(candidates.select("request_id", "submitted_at"),
                          ["submitted_at", "request_id"], "_k")
    pool = dense_number(free_slots(slots, instances), ["slot_id"], "_k")
    allocated = ranked.join(pool, "_k", "left").select(
        "request_id", "slot_id", "ip", F.lit(True).alias("_candidate"))

    out = creates.join(allocated, "request_id", "left")
    code = (F.when(F.col("_code") == 3, 3)
            .when(F.col("slot_id").isNotNull(), 0)
            .otherwise(2).cast("int"))
    reason = (F.when(F.col("_code") == 3, F.lit("invalid project name"))
              .when(F.col("slot_id").isNotNull(), F.lit("allocated"))
              .when(F.col("_candidate"), F.lit("no free slot left"))
              .otherwise(F.lit("project name already exists or was requested earlier")))
    return out.select("request_id", "name", "slot_id", "ip", code.alias("code"),
                      reason.alias("reason"))


def assign_ids(accepted: DataFrame, groups: DataFrame, order: str = "slot_id",
               id_col: str = "group_id") -> DataFrame:
    """New ids above the current maximum: the k-th row in ``order`` gets max + k.

    The maximum is a one-row aggregate, so broadcasting it is bounded.
    """
    top = groups.agg(F.coalesce(F.max("group_id"), F.lit(0)).alias("_max"))
    numbered = dense_number(accepted, [order], "_k")
    return (numbered.crossJoin(F.broadcast(top))
            .withColumn(id_col, F.col("_max") + F.col("_k"))
            .drop("_max", "_k"))


def project_slots(groups: DataFrame, instances: DataFrame, slots: DataFrame) -> DataFrame:
    """Each project joined to its instance and slot (inner joins)."""
    projects = project_groups(groups).select("group_id", F.col("name").alias("project"))
    return (projects.join(instances.select("group_id", "slot_id"), "group_id")
            .join(slots.select("slot_id", "ip", "environment"), "slot_id")
            .select("group_id", "project", "slot_id", "ip", "environment"))


def default_slot_settings(slots: DataFrame, default_slot: DataFrame) -> DataFrame:
    """The default slot's row; raises :class:`MissingDefaultSlot` when there is none."""
    result = (slots.select("slot_id", "ip", "environment")
              .join(default_slot.select("slot_id"), "slot_id", "left_semi"))
    if result.isEmpty():
        raise MissingDefaultSlot("the default slot pointer names no existing slot")
    return result


def default_project(default_slot: DataFrame, instances: DataFrame, groups: DataFrame) -> DataFrame:
    """The default project's group, found through the default slot, never by name."""
    held = instances.join(default_slot.select("slot_id"), "slot_id", "left_semi").select("group_id")
    return groups.join(held, "group_id", "left_semi").select("group_id", "name")


def slots_by_address(params: DataFrame, slots: DataFrame) -> DataFrame:
    """Per host address used in connection parameters: lowest matching slot and match count.

    Slots are aggregated by address before the join, so a heavily shared
    address costs one row on the build side.
    """
    addresses = (params.filter(F.col("name") == "hostname")
                 .select(F.col("value").alias("ip")).filter(F.col("ip").isNotNull()).distinct())
    by_ip = slots.groupBy("ip").agg(F.min("slot_id").alias("slot_id"),
                                    F.count("slot_id").alias("matches"))
    return (addresses.join(by_ip, "ip", "left")
            .select("ip", "slot_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def slot_pool_utilization(slots: DataFrame, instances: DataFrame) -> DataFrame:
    """Slots per /24 prefix: total, ignored, held by a project, free."""
    held = instances.select("slot_id").filter(F.col("slot_id").isNotNull()).distinct() \
        .withColumn("_held", F.lit(True))
    marked = slots.select("slot_id", "ip", "ignored").join(held, "slot_id", "left")
    in_use = F.coalesce(F.col("_held"), F.lit(False))
    ignored = F.coalesce(F.col("ignored"), F.lit(False))
    return (marked.groupBy(prefix24(F.col("ip")).alias("prefix"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(ignored).alias("ignored"),
                 F.count_if(in_use).alias("in_use"),
                 F.count_if(~ignored & ~in_use).alias("free")))


# ---------------------------------------------------------------- settings

def decode_slot_settings(slots: DataFrame) -> DataFrame:
    """One row per slot and key; the slot address comes first as PAGW_ADDRESS.

    A repeated key keeps its last value. PAGW_PASSWORD yields no row, and
    every row of a slot that stores one is flagged. Parsing is row-local.
    """
    pairs = F.concat(
        F.array(F.struct(F.lit(ADDRESS_KEY).alias("key"), F.col("ip").alias("value"))),
        F.coalesce(
            F.zip_with(S.setting_keys(F.col("environment")), S.setting_values(F.col("environment")),
                       lambda k, v: F.struct(k.alias("key"), v.alias("value"))),
            F.array().cast("array<struct<key:string,value:string>>")),
    )
    parsed = slots.select("slot_id", pairs.alias("_pairs"))
    flagged = F.exists("_pairs", lambda p: p["key"] == PASSWORD_KEY)
    unlocked = parsed.select("slot_id", flagged.alias("flagged"),
                             F.filter("_pairs", lambda p: p["key"] != PASSWORD_KEY).alias("_pairs"))
    kept = S.last_wins(F.col("_pairs"))
    return (unlocked.select("slot_id", "flagged", F.explode(kept).alias("p"))
            .select("slot_id", F.col("p.key").alias("key"), F.col("p.value").alias("value"),
                    "flagged"))


def encode_slot_settings(settings: DataFrame) -> DataFrame:
    """Write settings rows back as one ``KEY="value" `` string per slot.

    Keys starting ``PAGW_`` are kept in ascending binary order, apart from
    the password, the address and the address range. A slot with no such
    key gets an empty string.
    """
    keep = F.col("key").startswith("PAGW_") & ~F.col("key").isin(*NOT_ENCODED_KEYS)
    entries = F.sort_array(F.collect_list(F.when(keep, F.struct("key", "value"))))
    return settings.groupBy("slot_id").agg(
        F.array_join(F.transform(entries, lambda e: S.encode_pair(e["key"], e["value"])), "")
        .alias("environment"))


def extract_slot_setting(slots: DataFrame, key: str = "PAGW_MGMT_VLAN") -> DataFrame:
    """The first quoted value of ``key`` in each slot's settings, NULL when absent."""
    return slots.select("slot_id", S.first_setting(F.col("environment"), key).alias("value"))


# ------------------------------------------------------------ range blocks

CHUNK_ADDRESSES = 4096
VLAN_KEY = "PAGW_MGMT_VLAN"


def expand_slot_ranges(blocks: DataFrame, first_slot_id: int = 1) -> DataFrame:
    """One slot per address of each inclusive range, in block then address order.

    ``blocks``: block_no, first_ip (long), last_ip (long), first_vlan (int,
    NULL to keep counting). The management VLAN rises by one per address and
    carries on into the next block unless that block sets its own start.
    Reversed ranges are rejected as empty. Block offsets come from a
    distributed running scan. A block is first cut into chunks, which are spread over
    tasks and expanded there, so a large block is never one array or one task.
    """
    sized = blocks.withColumn(
        "_size", F.when(F.col("last_ip") >= F.col("first_ip"),
                        F.col("last_ip") - F.col("first_ip") + 1).otherwise(F.lit(0)))
    scanned = ordered_scan(
        sized.withColumn("_anchor_start", F.when(F.col("first_vlan").isNotNull(),
                                                 F.struct(F.col("block_no"), F.col("first_vlan")))),
        ["block_no"], sums={"_before": "_size"}, fills={"_anchor": "_anchor_start"})
    anchors = scanned.select("block_no", "_before").withColumnRenamed("block_no", "_anchor_no") \
        .withColumnRenamed("_before", "_anchor_before")
    with_anchor = scanned.join(anchors, F.col("_anchor.block_no") == F.col("_anchor_no"), "left")
    start_vlan = F.col("_anchor.first_vlan") + (F.col("_before") - F.col("_anchor_before"))
    chunks = with_anchor.filter(F.col("_size") > 0).select(
        "block_no", "_before", start_vlan.alias("_vlan0"), "first_ip", "last_ip",
        F.explode(F.sequence("first_ip", "last_ip", F.lit(CHUNK_ADDRESSES).cast("long")))
        .alias("_from"))
    last = F.least(F.col("_from") + CHUNK_ADDRESSES - 1, F.col("last_ip"))
    exploded = (chunks.repartition("block_no", "_from")
                .select("block_no", "_before", "_vlan0", "first_ip",
                        F.explode(F.sequence("_from", last)).alias("ip_num"))
                .withColumn("_i", F.col("ip_num") - F.col("first_ip")))
    return exploded.select(
        (F.lit(first_slot_id) + F.col("_before") + F.col("_i")).cast("long").alias("slot_id"),
        "block_no",
        long_to_ip(F.col("ip_num")).alias("ip"),
        (F.col("_vlan0") + F.col("_i")).cast("int").alias("mgmt_vlan"),
    )


def extend_slot_pool(slots: DataFrame, out_dir: str) -> DataFrame:
    """Complete every /16 range that the pool touches: one new slot per missing address.

    New slots take ids above the greatest one in address order over all ranges. They inherit the
    settings of their range's newest slot, apart from its password, and count its management
    VLAN on. A range has 65,536 addresses, so a window over one range is bounded, and so is
    the table of ranges itself. The pool with the new slots is written to ``out_dir``.
    """
    spark = slots.sparkSession
    held = (slots.withColumn("ip_num", ip_to_long(F.col("ip"))).filter("ip_num IS NOT NULL")
            .withColumn("range_no", F.shiftright("ip_num", 16)))
    ranges = held.groupBy("range_no").agg(
        F.max("slot_id").alias("slot_id"),
        (F.lit(1 << 16) - F.count_distinct("ip_num")).alias("_new"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_new").over(
        Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    source = slots.join(ranges.select("slot_id"), "slot_id", "left_semi")
    settings = decode_slot_settings(source)
    # Settings are written in key order, so the new VLAN goes between two encoded halves.
    first = encode_slot_settings(settings.filter(F.col("key") < VLAN_KEY))
    rest = encode_slot_settings(settings.filter(F.col("key") > VLAN_KEY))
    vlan = F.regexp_extract(S.last_setting(F.col("environment"), VLAN_KEY),
                            r"\A\s*([0-9]+)\s*\z", 1).try_cast("long")
    inherited = (source.select("slot_id", vlan.alias("_vlan"),
                               S.last_setting(F.col("environment"), "PAGW_HOST").alias("host"))
                 .join(first.withColumnRenamed("environment", "_first"), "slot_id", "left")
                 .join(rest.withColumnRenamed("environment", "_rest"), "slot_id", "left"))

    blocks = ranges.select("range_no", F.explode(F.sequence(F.lit(0), F.lit(255))).alias("_c"))
    addresses = (blocks.repartition("range_no", "_c").select(
        "range_no", F.explode(F.sequence(F.lit(0), F.lit(255))).alias("_d"), "_c")
        .select("range_no", (F.shiftleft("range_no", 16) + F.col("_c") * 256 + F.col("_d"))
                .alias("ip_num")))
    missing = (addresses.join(held.select("range_no", "ip_num"), ["range_no", "ip_num"],
                              "left_anti")
               .withColumn("_k", F.row_number().over(
                   Window.partitionBy("range_no").orderBy("ip_num"))))
    top = slots.agg(F.max("slot_id").alias("_max"))
    new_vlan = F.col("_vlan") + F.col("_k")
    (missing.join(ranges.join(inherited, "slot_id").drop("slot_id"), "range_no")
     .crossJoin(F.broadcast(top))
     .select((F.col("_max") + F.col("_before") + F.col("_k")).alias("slot_id"),
             long_to_ip(F.col("ip_num")).alias("ip"), "host", new_vlan.alias("mgmt_vlan"),
             F.concat(F.coalesce("_first", F.lit("")),
                      F.coalesce(S.encode_pair(F.lit(VLAN_KEY), new_vlan.cast("string")),
                                 F.lit("")),
                      F.coalesce("_rest", F.lit(""))).alias("environment"))
     .write.parquet(f"{out_dir}/_added.parquet"))
    added = spark.read.parquet(f"{out_dir}/_added.parquet")
    slots.unionByName(added.select("slot_id", "ip", F.lit(False).alias("ignored"), "environment")
                      ).write.parquet(f"{out_dir}/slots.parquet")
    return added.drop("environment")


def inherit_block_settings(block_settings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Settings in force in each block: set in a block, kept until redefined or unset.

    ``block_settings``: block_no, key, value, unset. Each (key, block) event
    opens an interval up to the key's next event; set intervals are expanded
    over the block numbers they cover and kept where a block exists.
    """
    last_block = blocks.agg(F.max("block_no").alias("_last"))
    w = Window.partitionBy("key").orderBy("block_no")
    events = (block_settings
              .withColumn("_next", F.lead("block_no").over(w))
              .crossJoin(F.broadcast(last_block))
              .filter(~F.coalesce(F.col("unset"), F.lit(False))))
    end = F.coalesce(F.col("_next") - 1, F.col("_last"))
    spans = events.filter(end >= F.col("block_no")).select(
        "key", "value", F.explode(F.sequence(F.col("block_no"), end)).alias("block_no"))
    return (spans.join(blocks.select("block_no").distinct(), "block_no", "left_semi")
            .select("block_no", "key", "value"))


def gateway_specs(project_slot_rows: DataFrame) -> DataFrame:
    """The gateway VM each project should run, from its slot settings (last value wins)."""
    env = F.col("environment")

    def last(key: str):
        return S.last_setting(env, key)

    pub_vlan = last("PAGW_PUB_VLAN")
    mgmt_bridge, pub_bridge = last("PAGW_HOST_MGMT_BRIDGE"), last("PAGW_HOST_PUB_BRIDGE")
    net0 = F.when(mgmt_bridge.isNotNull(), F.concat(
        F.lit("virtio,bridge="), mgmt_bridge, F.lit(",tag="), last("PAGW_MGMT_VLAN")))
    net1 = F.when(pub_bridge.isNotNull(), F.concat(
        F.lit("virtio,bridge="), pub_bridge,
        F.when(pub_vlan.isNotNull() & (pub_vlan != ""), F.concat(F.lit(",tag="), pub_vlan))
        .otherwise(F.lit(""))))
    return project_slot_rows.select(
        "group_id",
        F.concat(F.lit("PAGW-"), F.col("project")).alias("vm_name"),
        last("PAGW_HOST").alias("host"),
        F.col("ip"),
        last("PAGW_MASK").alias("mask"),
        last("PAGW_GATEWAY").alias("gateway"),
        last("PAGW_STORAGE_POOL").alias("storage"),
        F.lit(2).alias("cores"),
        F.lit(2048).alias("memory_mb"),
        net0.alias("net0"),
        net1.alias("net1"),
    )
