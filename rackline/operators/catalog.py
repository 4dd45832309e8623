"""The connection catalog: group tree, integrity rules and derived views.

Groups form a tree: root ``Projects`` -> project -> ``Resources`` and
``Project toolbox`` -> one group per server or VM. Stored data can hold
orphans and cycles, so paths are resolved by iterative pointer jumping
(each round doubles the resolved chain length) instead of a recursive
query with a depth limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions import settings as S
from rackline.operators.slots import project_groups

TOOLBOX_GROUP = "Project toolbox"
RESOURCES_GROUP = "Resources"
VM_GROUP_PREFIX = "<vm-"
# Toolbox connections every project gets, with the account each logs in as.
TOOLBOX_CONNECTIONS = (("ARP Scan", "arpscan"), ("Wireguard VPN", "wireguard"), ("PPTP VPN", "pptp"))
MAX_ROUNDS = 64


def resolve_group_paths(groups: DataFrame) -> DataFrame:
    """Path from the root, depth and project of every group; orphans and cycles flagged.

    Each pending row carries the chain of ids and names it has resolved so
    far and the next ancestor to look up. One round joins pending rows with
    the state of that ancestor and appends its chain, so the resolved length
    doubles per round and a tree of depth d needs about log2(d) rounds. The
    loop's only driver work is one check per round, and each round starts from
    the last one's checkpoint.
    """
    spark = groups.sparkSession
    from rackline.session import checkpoint_root
    checkpoint_root(spark)
    base = groups.select("group_id", "parent_id", "name").dropDuplicates(["group_id"])
    state = base.select(
        "group_id",
        F.col("parent_id").alias("next"),
        F.array(F.col("group_id")).alias("ids"),
        F.array(F.col("name")).alias("names"),
        F.when(F.col("parent_id").isNull(), F.lit("ok")).alias("status"),
    )
    for _ in range(MAX_ROUNDS):
        pending = state.filter(F.col("status").isNull())
        if pending.isEmpty():
            break
        done = state.filter(F.col("status").isNotNull())
        anc = state.select(F.col("group_id").alias("_a_id"), F.col("next").alias("_a_next"),
                           F.col("ids").alias("_a_ids"), F.col("names").alias("_a_names"),
                           F.col("status").alias("_a_status"))
        joined = pending.join(anc, pending["next"] == anc["_a_id"], "left")
        overlap = F.arrays_overlap(F.col("_a_ids"), F.col("ids"))
        new_status = (F.when(F.col("_a_id").isNull(), F.lit("orphan"))
                      .when(overlap, F.lit("cycle"))
                      .otherwise(F.col("_a_status")))
        stepped = joined.select(
            "group_id",
            F.when(new_status.isNull(), F.col("_a_next")).alias("next"),
            F.when(F.col("_a_id").isNotNull() & ~overlap,
                   F.concat(F.col("_a_ids"), F.col("ids"))).otherwise(F.col("ids")).alias("ids"),
            F.when(F.col("_a_id").isNotNull() & ~overlap,
                   F.concat(F.col("_a_names"), F.col("names"))).otherwise(F.col("names"))
            .alias("names"),
            new_status.alias("status"),
        )
        state = done.unionByName(stepped)
        state = state.checkpoint()
    ok = F.col("status") == "ok"
    depth = F.size("ids") - 1
    return state.select(
        "group_id",
        F.when(ok, F.col("names")).alias("path"),
        F.when(ok, depth).cast("int").alias("depth"),
        F.when(ok & (depth >= 1), F.element_at("ids", 2)).alias("project_id"),
        F.coalesce(F.col("status"), F.lit("cycle")).alias("status"),
    )


def check_constraints(slots: DataFrame, instances: DataFrame, default_slot: DataFrame,
                      groups: DataFrame, connections: DataFrame, params: DataFrame) -> DataFrame:
    """Catalog rows breaking key, unique, not-null, length, foreign-key or one-row rules.

    Returns (table_name, rule, key, n); empty means a clean catalog.
    """
    def txt(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))

    def dup(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
        key = F.concat_ws("|", *[txt(c) for c in cols]) if len(cols) > 1 else txt(cols[0])
        return (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key", "n"))

    def each(df: DataFrame, table: str, *rules: tuple) -> DataFrame:
        """Rows breaking any of the (rule, condition, key) in one pass over the table."""
        broken = F.array_compact(F.array(*[
            F.when(bad, F.struct(F.lit(rule).alias("rule"), key.alias("key")))
            for rule, bad, key in rules]))
        return (df.select(F.inline(broken)).groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(table).alias("table_name"), "rule", "key", "n"))

    def rows(df: DataFrame, table: str, rule: str, key) -> DataFrame:
        return (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "key", "n"))

    def null(*cols: str) -> tuple:
        return "not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]), txt(cols[0])

    def missing(child: DataFrame, col: str, parent: DataFrame, pcol: str, table: str) -> DataFrame:
        refs = child.filter(F.col(col).isNotNull()).select(F.col(col).alias("_ref"))
        keys = parent.select(F.col(pcol).alias("_ref")).filter(F.col("_ref").isNotNull())
        return rows(refs.join(keys, "_ref", "left_anti"), table, "foreign_key",
                    F.col("_ref").cast("string"))

    one_row = (default_slot.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") != 1)
               .select(F.lit("default_slot").alias("table_name"), F.lit("one_row").alias("rule"),
                       F.lit("*").alias("key"), "n"))
    parts = [
        dup(slots, "slots", "primary_key", ["slot_id"]),
        dup(groups, "conn_groups", "primary_key", ["group_id"]),
        dup(connections, "connections", "primary_key", ["connection_id"]),
        dup(params, "conn_params", "primary_key", ["connection_id", "name"]),
        dup(instances.filter(F.col("slot_id").isNotNull()), "instances", "unique", ["slot_id"]),
        dup(instances.filter(F.col("group_id").isNotNull()), "instances", "unique", ["group_id"]),
        each(slots, "slots", null("slot_id", "ip", "ignored", "environment"),
             ("length", F.length("ip") > 15, F.col("ip")),
             ("length", F.length("environment") > 5000, F.col("environment"))),
        each(instances, "instances", null("slot_id", "group_id")),
        each(default_slot, "default_slot", null("slot_id")),
        each(connections, "connections", ("not_null", F.col("name").isNull(), txt("connection_id"))),
        missing(instances, "slot_id", slots, "slot_id", "instances"),
        missing(instances, "group_id", groups, "group_id", "instances"),
        missing(default_slot, "slot_id", slots, "slot_id", "default_slot"),
        missing(groups, "parent_id", groups, "group_id", "conn_groups"),
        missing(connections, "group_id", groups, "group_id", "connections"),
        missing(params, "connection_id", connections, "connection_id", "conn_params"),
        one_row,
    ]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "rule", "key").agg(F.sum("n").cast("long").alias("n")))


def _held_slots(groups: DataFrame, instances: DataFrame, slots: DataFrame) -> DataFrame:
    """Projects with the lowest existing slot they hold, and its address."""
    held = (instances.join(slots.select("slot_id", "ip"), "slot_id")
            .groupBy("group_id").agg(F.min(F.struct("slot_id", "ip")).alias("_s")))
    return (project_groups(groups).select("group_id").join(held, "group_id")
            .select(F.col("group_id").alias("project_group_id"),
                    F.col("_s.slot_id").alias("slot_id"), F.col("_s.ip").alias("ip")))


def toolbox_template(spark) -> DataFrame:
    """The three toolbox connections and their accounts (a fixed three-row table)."""
    return spark.createDataFrame(
        [(name, user) for name, user in TOOLBOX_CONNECTIONS],
        "connection_name string, username string")


def build_toolboxes(groups: DataFrame, instances: DataFrame, slots: DataFrame,
                    connections: DataFrame, params: DataFrame) -> DataFrame:
    """Toolbox connections every project should have, and whether each is present."""
    projects = _held_slots(groups, instances, slots)
    template = toolbox_template(groups.sparkSession)
    wanted = projects.crossJoin(F.broadcast(template))
    boxes = groups.filter(F.col("name") == TOOLBOX_GROUP).select(
        F.col("group_id").alias("_box"), F.col("parent_id").alias("project_group_id"))
    hostnames = params.filter(F.col("name") == "hostname").select(
        "connection_id", F.col("value").alias("ip"))
    existing = (connections.filter(F.col("protocol") == "ssh")
                .select("connection_id", F.col("group_id").alias("_box"),
                        F.col("name").alias("connection_name"))
                .join(boxes, "_box").join(hostnames, "connection_id")
                .select("project_group_id", "connection_name", "ip").distinct()
                .withColumn("present", F.lit(True)))
    return (wanted.join(existing, ["project_group_id", "connection_name", "ip"], "left")
            .select("project_group_id", "connection_name", F.col("ip").alias("hostname"),
                    F.lit(22).alias("port"), "username",
                    F.coalesce("present", F.lit(False)).alias("present")))


def spread_params(params: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per connection with the named parameters as columns (fixed list pivot)."""
    return params.filter(F.col("name").isin(*names)).groupBy("connection_id").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n.replace("-", "_"))
          for n in names])


def connection_directory(connections: DataFrame, params: DataFrame, paths: DataFrame) -> DataFrame:
    """One row per connection with its non-secret parameters and group path."""
    spread = spread_params(params, ("hostname", "port", "username", "command"))
    return (connections.select("connection_id", "name", "protocol", "group_id")
            .join(spread, "connection_id", "left")
            .join(paths.select("group_id", "path"), "group_id", "left")
            .select("connection_id", "name", "protocol", "path", "hostname",
                    F.col("port").try_cast("int").alias("port"), "username", "command"))


def project_resource_summary(paths: DataFrame, groups: DataFrame, instances: DataFrame,
                             slots: DataFrame, connections: DataFrame) -> DataFrame:
    """Per project: servers, VMs and console connections below it, and its address."""
    info = paths.filter(F.col("status") == "ok").join(groups.select("group_id", "name"), "group_id")
    projects = info.filter(F.col("depth") == 1).select("group_id", F.col("name").alias("project"))
    resources = info.filter((F.col("depth") == 3)
                            & (F.element_at("path", 3) == RESOURCES_GROUP))
    per_project = resources.groupBy(F.col("project_id").alias("group_id")).agg(
        F.count_if(~F.col("name").startswith(VM_GROUP_PREFIX)).alias("servers"),
        F.count_if(F.col("name").startswith(VM_GROUP_PREFIX)).alias("vms"))
    below = info.filter(F.col("depth") >= 2).select("group_id", "project_id")
    conns = (connections.select("group_id").join(below, "group_id")
             .groupBy(F.col("project_id").alias("group_id"))
             .agg(F.count(F.lit(1)).alias("connections")))
    ips = (instances.join(slots.select("slot_id", "ip"), "slot_id")
           .groupBy("group_id").agg(F.min_by("ip", "slot_id").alias("ip")))
    return (projects.join(ips, "group_id", "left").join(per_project, "group_id", "left")
            .join(conns, "group_id", "left")
            .select("group_id", "project", "ip",
                    F.coalesce("servers", F.lit(0)).cast("long").alias("servers"),
                    F.coalesce("vms", F.lit(0)).cast("long").alias("vms"),
                    F.coalesce("connections", F.lit(0)).cast("long").alias("connections")))


def assignment_claims(slots: DataFrame, instances: DataFrame, connections: DataFrame,
                      params: DataFrame) -> DataFrame:
    """(rule, key, owner) claims on values that must be unique across the fleet."""
    held = instances.join(slots.select("slot_id", "ip", "environment"), "slot_id")
    gateway = held.select(F.lit("gateway_address").alias("rule"), F.col("ip").alias("key"),
                          F.col("group_id").alias("owner"))
    vlan = held.select(F.lit("mgmt_vlan").alias("rule"),
                       S.first_setting(F.col("environment"), "PAGW_MGMT_VLAN").alias("key"),
                       F.col("group_id").alias("owner"))
    spread = spread_params(params, ("hostname", "port"))
    vnc = (connections.filter(F.col("protocol") == "vnc").select("connection_id")
           .join(spread, "connection_id")
           .filter(F.col("hostname").isNotNull() & F.col("port").isNotNull())
           .select(F.lit("vnc_port").alias("rule"),
                   F.concat_ws(":", "hostname", "port").alias("key"),
                   F.col("connection_id").alias("owner")))
    return gateway.unionByName(vlan).unionByName(vnc).filter(F.col("key").isNotNull())


def audit_assignments(claims: DataFrame) -> DataFrame:
    """Keys claimed by more than one distinct owner under one rule."""
    return (claims.select("rule", "key", "owner").distinct()
            .groupBy("rule", "key").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))
