"""Catalog jobs over a folder of fleet tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.operators import catalog as C
from rackline.operators import changes as M
from rackline.operators import commands as K
from rackline.operators import queue as Q
from rackline.operators import slots as O
from rackline.session import work_dir
from rackline.sources.tables import CATALOG_TABLES, REQUIRED_COLUMNS, Tables, read_table
from rackline.sources.versions import CatalogStore


def validate_project_names(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed name and validity code of every project request."""
    return O.validate_project_names(Tables(spark, root).project_requests)


def free_slots(spark: SparkSession, root: str) -> DataFrame:
    """Slots neither ignored nor held by a project."""
    t = Tables(spark, root)
    return O.free_slots(t.slots, t.instances)


def allocate_slots(spark: SparkSession, root: str) -> DataFrame:
    """Which slot each new project of the request batch gets, and why others are refused."""
    t = Tables(spark, root)
    return O.allocate_slots(t.project_requests, t.slots, t.instances, t.conn_groups)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New project group ids for the accepted requests, above the current maximum."""
    t = Tables(spark, root)
    accepted = allocate_slots(spark, root).filter(F.col("code") == 0).select("request_id", "slot_id")
    return O.assign_ids(accepted, t.conn_groups).select("request_id", "group_id")


def project_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every project with its slot, address and stored settings."""
    t = Tables(spark, root)
    return O.project_slots(t.conn_groups, t.instances, t.slots)


def default_slot_settings(spark: SparkSession, root: str) -> DataFrame:
    """Address and settings of the default slot; fails when it is missing."""
    t = Tables(spark, root)
    return O.default_slot_settings(t.slots, t.default_slot)


def default_project(spark: SparkSession, root: str) -> DataFrame:
    """The default project group, found through the default slot."""
    t = Tables(spark, root)
    return O.default_project(t.default_slot, t.instances, t.conn_groups)


def slots_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Slots matching each host address used in connection parameters."""
    t = Tables(spark, root)
    return O.slots_by_address(t.conn_params, t.slots)


def slot_pool_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Slots per /24 prefix: total, ignored, in use, free."""
    t = Tables(spark, root)
    return O.slot_pool_utilization(t.slots, t.instances)


def decode_slot_settings(spark: SparkSession, root: str) -> DataFrame:
    """Key and value rows of every slot's settings string."""
    return O.decode_slot_settings(Tables(spark, root).slots)


def encode_slot_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings rows written back into one settings string per slot."""
    return O.encode_slot_settings(O.decode_slot_settings(Tables(spark, root).slots))


def extract_slot_setting(spark: SparkSession, root: str, key: str = "PAGW_MGMT_VLAN") -> DataFrame:
    """One setting (first value) from every slot."""
    return O.extract_slot_setting(Tables(spark, root).slots, key)


def gateway_specs(spark: SparkSession, root: str) -> DataFrame:
    """The gateway VM each project should have."""
    return O.gateway_specs(project_slots(spark, root))


def resolve_group_paths(spark: SparkSession, root: str) -> DataFrame:
    """Path, depth, project and status of every connection group."""
    return C.resolve_group_paths(Tables(spark, root).conn_groups)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows breaking the catalog's integrity rules."""
    t = Tables(spark, root)
    return C.check_constraints(t.slots, t.instances, t.default_slot, t.conn_groups,
                               t.connections, t.conn_params)


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Read each catalog table with its declared schema (failing on drift) and count rows."""
    parts = []
    for name in CATALOG_TABLES:
        df = read_table(spark, root, name, strict=True)
        required = REQUIRED_COLUMNS[name]
        bad = F.lit(False)
        for col in required:
            bad = bad | F.col(col).isNull()
        parts.append(df.select(*required).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(bad).alias("rejected"))
            .select(F.lit(name).alias("table_name"), "row_count", "rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_toolboxes(spark: SparkSession, root: str) -> DataFrame:
    """Toolbox connections each project should have and whether they exist."""
    t = Tables(spark, root)
    return C.build_toolboxes(t.conn_groups, t.instances, t.slots, t.connections, t.conn_params)


def connection_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every console connection with its parameters and group path."""
    t = Tables(spark, root)
    return C.connection_directory(t.connections, t.conn_params, C.resolve_group_paths(t.conn_groups))


def project_resource_summary(spark: SparkSession, root: str) -> DataFrame:
    """Servers, VMs and connections per project, with its address."""
    t = Tables(spark, root)
    return C.project_resource_summary(C.resolve_group_paths(t.conn_groups), t.conn_groups,
                                      t.instances, t.slots, t.connections)


def audit_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-unique values claimed more than once."""
    t = Tables(spark, root)
    return C.audit_assignments(C.assignment_claims(t.slots, t.instances, t.connections,
                                                   t.conn_params))


def parse_driver_commands(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and checked console driver command lines."""
    return K.parse_driver_commands(Tables(spark, root).conn_params)


def resource_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lock key of every valid console command."""
    return K.resource_keys(parse_driver_commands(spark, root))


def _catalog(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in CATALOG_TABLES}


def create_projects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Create the requested projects and write a new catalog version."""
    t = Tables(spark, root)
    out_dir = out_dir or work_dir(spark, "catalog-create")
    return M.create_projects(_catalog(t), t.project_requests, out_dir)


def remove_projects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Remove the requested projects and write a new catalog version."""
    t = Tables(spark, root)
    out_dir = out_dir or work_dir(spark, "catalog-remove")
    return M.remove_projects(_catalog(t), t.project_requests,
                             C.resolve_group_paths(t.conn_groups), out_dir)


def work_request_queue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Work off creations and removals in their order, on a catalog with published versions.

    ``out_dir`` may name a store that earlier runs have left; a new one starts with the tables.
    """
    store = CatalogStore(spark, out_dir or work_dir(spark, "catalog-store"), first=root)
    return Q.work_request_queue(store, Tables(spark, root).project_requests)


def retire_projects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Remove requested projects, keeping their servers and VMs in the default project."""
    t = Tables(spark, root)
    return M.retire_projects(_catalog(t), t.project_requests, default_project(spark, root),
                             out_dir or work_dir(spark, "catalog-retire"))


def extend_slot_pool(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Complete the pool's address ranges with new slots, as a new version of the table."""
    return O.extend_slot_pool(Tables(spark, root).slots, out_dir or work_dir(spark, "slot-pool"))


def apply_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the project creations of the request batch to ``conn_groups`` as keyed
    inserts, plus updates that re-trim stored project names, and write the new table."""
    t = Tables(spark, root)
    allocation = allocate_slots(spark, root)
    plan = M.plan_projects(allocation, t.conn_groups, t.connections)
    inserts = M.project_rows(plan, t.conn_groups)["conn_groups"].withColumn("op", F.lit("insert"))
    from rackline.functions.text import strip_space
    renames = (O.project_groups(t.conn_groups)
               .filter(F.col("name") != strip_space(F.col("name")))
               .select("group_id", "parent_id", strip_space(F.col("name")).alias("name"),
                       F.lit("update").alias("op")))
    changed = M.apply_changes(t.conn_groups, inserts.unionByName(renames), ["group_id"])
    out_dir = out_dir or work_dir(spark, "catalog-changes")
    paths = M.write_version({"conn_groups": changed}, out_dir)
    return spark.read.parquet(paths["conn_groups"])


def enrol_servers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Register every controller with recorded system information as an enrolled server
    under the default project's Resources group; returns the rows added per table."""
    from rackline.operators.changes import default_resources, enrolled_servers
    t = Tables(spark, root)
    servers = enrolled_servers(t.captures)
    resources = default_resources(default_project(spark, root), t.conn_groups)
    added = M.enrol_servers(servers, resources, t.conn_groups, t.connections)
    out_dir = out_dir or work_dir(spark, "catalog-enrol-servers")
    M.write_version(M.merge_rows(_catalog(t), added), out_dir)
    return _added_counts(spark, added)


def _added_counts(spark: SparkSession, added: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows_added"))
             .select(F.lit(name).alias("table_name"), "rows_added") for name, df in added.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
