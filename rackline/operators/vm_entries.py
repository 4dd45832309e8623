"""VM groups of the catalog against the VMs that the hypervisors report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.functions import settings as S
from rackline.operators.catalog import resolve_group_paths, spread_params
from rackline.operators.changes import (drop_groups, next_ids, require_resources, vm_console_rows,
                                        write_version)
from rackline.operators.commands import parse_driver_commands
from rackline.operators.inventory import GATEWAY_PREFIX
from rackline.operators.numbering import dense_number

VM_GROUP = r"(?s)\A<vm-([0-9]+) on ([^,]+), (.*)>\z"
VM_COMMANDS = ("Dashboard", "Snapshots", "Backups")
# Parent that stands above removed groups while their descendants are looked up.
_REMOVED_ROOT = -1


def vm_entries(groups: DataFrame) -> DataFrame:
    """Groups named ``<vm-ID on HOST, NAME>`` with the parts of their names."""
    def part(n: int):
        return F.regexp_extract("name", VM_GROUP, n)

    return (groups.filter(F.col("name").rlike(VM_GROUP))
            .select("group_id", part(2).alias("host"), part(1).try_cast("long").alias("vm_id"),
                    part(3).alias("entry_name"))
            .filter("vm_id IS NOT NULL"))


def audit_vm_segments(groups: DataFrame, paths: DataFrame, project_slots: DataFrame,
                      nics: DataFrame) -> DataFrame:
    """Whether each VM is plugged into its own project's VLAN, and into how many others'.

    A project has one segment, so the other projects of a VM are the sum, over the tags of its
    interfaces, of the projects on that tag, without its own. Counting projects per tag first
    keeps the join at one row per tag of a VM, however many projects share a segment.
    """
    number = F.regexp_extract(S.last_setting(F.col("environment"), "PAGW_MGMT_VLAN"),
                              r"\A\s*([0-9]+)\s*\z", 1).try_cast("long")
    segments = (project_slots.groupBy(F.col("group_id").alias("project_id"))
                .agg(F.min_by(number, "slot_id").alias("segment"))
                .filter("segment IS NOT NULL"))
    sharing = segments.groupBy(F.col("segment").alias("tag")).agg(
        F.count(F.lit(1)).alias("projects"))
    tags = nics.select("host", "vm_id", F.col("tag").cast("long").alias("tag")).distinct()
    owned = (vm_entries(groups).join(paths.select("group_id", "project_id"), "group_id")
             .filter("project_id IS NOT NULL").join(tags, ["host", "vm_id"])
             .join(segments, "project_id", "left").join(sharing, "tag", "left"))
    attached = F.coalesce(F.max(F.col("tag") == F.col("segment")), F.lit(False))
    return owned.groupBy("group_id", "host", "vm_id", "project_id").agg(
        attached.alias("attached"),
        (F.coalesce(F.sum("projects"), F.lit(0)) - attached.cast("long")).alias("other_projects"))


def _complete_groups(connections: DataFrame, params: DataFrame) -> DataFrame:
    """(group_id, vm_id) of groups that hold all four console entries of that VM."""
    named = connections.select("connection_id", "group_id", "name", "protocol")
    screens = (named.filter("name = 'VGA output' AND protocol = 'vnc'")
               .join(spread_params(params, ("port",)), "connection_id")
               .select("group_id", "name", (F.col("port").try_cast("long") - 5900).alias("vm_id"),
                       "port")
               .filter(F.col("port") == (F.col("vm_id") + 5900).cast("string")).drop("port"))
    commands = (named.filter(F.col("name").isin(*VM_COMMANDS))
                .join(parse_driver_commands(params).filter("error IS NULL"), "connection_id")
                .select("group_id", "name", "vm_id"))
    return (screens.unionByName(commands).groupBy("group_id", "vm_id")
            .agg(F.count_distinct("name").alias("n"))
            .filter(F.col("n") == len(VM_COMMANDS) + 1).drop("n"))


def plan_vm_sync(vms: DataFrame, groups: DataFrame, connections: DataFrame,
                 params: DataFrame) -> DataFrame:
    """What to do with each VM found or entered: add, remove, repair or keep.

    Gateways are no entries of their own. Hosts without a VM list are left alone. The lowest
    entry of a VM stays; the others are surplus.
    """
    name = F.coalesce("name", F.lit(""))
    found = (vms.filter(~name.startswith(GATEWAY_PREFIX))
             .select("host", "vm_id", name.alias("vm_name")))
    entries = (vm_entries(groups).join(vms.select("host").distinct(), "host", "left_semi")
               .groupBy("host", "vm_id")
               .agg(F.min(F.struct("group_id", "entry_name")).alias("entry"),
                    (F.count(F.lit(1)) - 1).alias("surplus")))
    both = (found.join(entries, ["host", "vm_id"], "full_outer")
            .withColumn("group_id", F.col("entry.group_id"))
            .join(_complete_groups(connections, params).withColumn("complete", F.lit(True)),
                  ["group_id", "vm_id"], "left"))
    action = (F.when(F.col("group_id").isNull(), "add")
              .when(F.col("vm_name").isNull(), "remove")
              .when((F.col("vm_name") != F.col("entry.entry_name")) | F.col("complete").isNull(),
                    "repair").otherwise("keep"))
    return both.select("host", "vm_id", action.alias("action"), "group_id",
                       F.coalesce("surplus", F.lit(0)).alias("surplus"), "vm_name")


def sync_vm_catalog(catalog: dict[str, DataFrame], vms: DataFrame, resources: DataFrame,
                    out_dir: str) -> DataFrame:
    """Bring the VM entries in line with the listed VMs and write a new catalog version.

    ``resources`` holds the group that new entries go under. The plan, with the ids of new
    groups and connections, is written first, so all tables follow from the same decisions. A
    repaired group keeps its id, place and further connections; its name and its four console
    entries are written anew. An entry that stays but lies below a removed one moves to the
    Resources group.
    """
    spark = vms.sparkSession
    groups, connections = catalog["conn_groups"], catalog["connections"]
    parent = require_resources(resources)
    decided = f"{out_dir}/_plan.parquet"
    plan_vm_sync(vms, groups, connections, catalog["conn_params"]).write.parquet(decided)
    plan = spark.read.parquet(decided)

    written = f"{out_dir}/_written.parquet"
    maxima = next_ids(groups, "group_id").crossJoin(
        next_ids(connections, "connection_id").withColumnRenamed("_max", "_cmax"))
    (dense_number(plan.filter("action IN ('add', 'repair')"), ["host", "vm_id"], "_k")
     .crossJoin(F.broadcast(maxima))
     .select("host", "vm_id", "action",
             F.coalesce("group_id", F.col("_max") + F.col("_k")).alias("group_id"),
             F.format_string("<vm-%d on %s, %s>", "vm_id", "host", "vm_name").alias("group_name"),
             (F.lit(5900) + F.col("vm_id")).alias("vnc_port"),
             (F.col("_cmax") + (F.col("_k") - 1) * 4).alias("_cbase"))
     .write.parquet(written))
    owners = spark.read.parquet(written)

    staying = plan.filter("action IN ('keep', 'repair')").select("group_id")
    removed = (vm_entries(groups)
               .join(plan.select("host", "vm_id"), ["host", "vm_id"], "left_semi")
               .join(staying, "group_id", "left_anti").select("group_id"))
    below = f"{out_dir}/_removed_groups.parquet"
    marked = (groups.join(removed.withColumn("gone", F.lit(True)), "group_id", "left")
              .join(staying.withColumn("stays", F.lit(True)), "group_id", "left"))
    forest = marked.select("group_id", F.when(F.col("gone"), _REMOVED_ROOT).when(
        F.col("stays"), None).otherwise(F.col("parent_id")).cast("long").alias("parent_id"), "name")
    root = spark.range(1).select(F.lit(_REMOVED_ROOT).cast("long").alias("group_id"),
                                 F.lit(None).cast("long").alias("parent_id"),
                                 F.lit("").alias("name"))
    (resolve_group_paths(forest.unionByName(root)).select("group_id", "project_id")
     .join(removed.withColumnRenamed("group_id", "project_id"), "project_id", "left_semi")
     .select("group_id").write.parquet(below))
    doomed = spark.read.parquet(below)

    new_conns, new_params = vm_console_rows(owners)
    standard = (connections.filter(F.col("name").isin("VGA output", *VM_COMMANDS))
                .join(owners.filter("action = 'repair'"), "group_id", "left_semi")
                .select("connection_id"))
    version = drop_groups(catalog, doomed)
    lost_parent = doomed.select(F.col("group_id").alias("parent_id"), F.lit(True).alias("lost"))
    kept = (version["conn_groups"].join(lost_parent, "parent_id", "left")
            .join(owners.filter("action = 'repair'").select("group_id", "group_name"),
                  "group_id", "left")
            .select("group_id", F.when(F.col("lost"), F.lit(parent)).otherwise(F.col("parent_id"))
                    .alias("parent_id"), F.coalesce("group_name", "name").alias("name")))
    version["conn_groups"] = kept.unionByName(owners.filter("action = 'add'").select(
        "group_id", F.lit(parent).cast("long").alias("parent_id"),
        F.col("group_name").alias("name")))
    version["connections"] = (version["connections"].join(standard, "connection_id", "left_anti")
                              .unionByName(new_conns))
    version["conn_params"] = (version["conn_params"].join(standard, "connection_id", "left_anti")
                              .unionByName(new_params))
    write_version(version, out_dir)
    return plan.drop("vm_name")
