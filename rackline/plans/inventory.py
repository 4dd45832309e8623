"""Inventory jobs over recorded device output: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackline.operators import changes as M
from rackline.operators import commands as K
from rackline.operators import inventory as V
from rackline.operators import profiles as P
from rackline.operators import slots as O
from rackline.operators import vm_entries as E
from rackline.operators.acceptance import confirm_setting_changes as confirm
from rackline.operators.catalog import resolve_group_paths
from rackline.plans.catalog import _catalog, default_project, project_slots
from rackline.operators.usage import project_last_use as last_use
from rackline.session import work_dir
from rackline.sources import captures as CAP
from rackline.sources.tables import Tables


def ingest_captures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numbered lines of the latest capture of every target, written partitioned by kind."""
    out_dir = out_dir or work_dir(spark, "capture-lines")
    return CAP.ingest_captures(Tables(spark, root).captures, out_dir)


def profile_names(spark: SparkSession, root: str) -> DataFrame:
    """Profile file name of each controller from its MAC address."""
    return V.profile_names(Tables(spark, root).captures)


def describe_vms(spark: SparkSession, root: str) -> DataFrame:
    """Name and description of each VM."""
    return V.describe_vms(Tables(spark, root).captures)


def list_optical_drives(spark: SparkSession, root: str) -> DataFrame:
    return V.list_optical_drives(Tables(spark, root).captures)


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return V.list_snapshots(Tables(spark, root).captures)


def mounted_images(spark: SparkSession, root: str) -> DataFrame:
    return V.mounted_images(Tables(spark, root).captures)


def list_vms(spark: SparkSession, root: str) -> DataFrame:
    return V.list_vms(Tables(spark, root).captures)


def list_vm_nics(spark: SparkSession, root: str) -> DataFrame:
    return V.list_vm_nics(Tables(spark, root).captures)


def list_backups(spark: SparkSession, root: str) -> DataFrame:
    return V.list_backups(Tables(spark, root).captures)


def backup_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return V.backup_prefixes(list_backups(spark, root))


def backup_retention(spark: SparkSession, root: str) -> DataFrame:
    return V.backup_retention(list_backups(spark, root))


def list_host_images(spark: SparkSession, root: str) -> DataFrame:
    return V.list_host_images(Tables(spark, root).captures)


def scan_image_library(spark: SparkSession, root: str) -> DataFrame:
    return V.scan_image_library(Tables(spark, root).captures)


def find_gateway_vms(spark: SparkSession, root: str) -> DataFrame:
    return V.find_gateway_vms(project_slots(spark, root), Tables(spark, root).captures)


def vms_without_backups(spark: SparkSession, root: str) -> DataFrame:
    caps = Tables(spark, root).captures
    return V.vms_without_backups(V.list_vms(caps), V.list_backups(caps), V.backup_stores(caps))


def vm_inventory(spark: SparkSession, root: str) -> DataFrame:
    caps = Tables(spark, root).captures
    return V.vm_inventory(V.describe_vms(caps), V.list_optical_drives(caps),
                          V.list_snapshots(caps), V.backup_retention(V.list_backups(caps)))


def gateway_fleet_reconcile(spark: SparkSession, root: str) -> DataFrame:
    specs = O.gateway_specs(project_slots(spark, root))
    return V.gateway_fleet_reconcile(specs, V.list_vms(Tables(spark, root).captures))


def enrol_vms(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Plan catalog entries for every configured VM and write the new catalog version."""
    from rackline.operators.changes import default_resources
    t = Tables(spark, root)
    plan = V.enrol_vm_plan(V.describe_vms(t.captures))
    out_dir = out_dir or work_dir(spark, "catalog-enrol-vms")
    plan_path = f"{out_dir}/_plan.parquet"
    plan.write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    resources = default_resources(default_project(spark, root), t.conn_groups)
    added = M.enrol_vms(plan, resources, t.conn_groups, t.connections)
    M.write_version(M.merge_rows(_catalog(t), added), out_dir)
    return plan


def classify_command_results(spark: SparkSession, root: str) -> DataFrame:
    return K.classify_command_results(Tables(spark, root).captures)


def plan_accounts(spark: SparkSession, root: str) -> DataFrame:
    caps = Tables(spark, root).captures
    return P.plan_accounts(caps.filter(caps.kind == "sysinfo").select("host"))


def enrolment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """First failing stage of each enrolment run, from command replies and profile exports."""
    from rackline.operators.jobs import enrolment_outcomes as outcomes, enrolment_steps
    t = Tables(spark, root)
    return outcomes(enrolment_steps(t.captures, t.job_events))


def unsafe_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    from rackline.operators.sessions import setting_states, unsafe_state_intervals as intervals
    return intervals(setting_states(Tables(spark, root).captures))


def confirm_setting_changes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each written controller setting was acknowledged and took effect."""
    return confirm(Tables(spark, root).captures)


def audit_vm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Whether each VM is plugged into its project's network segment, and no other's."""
    t = Tables(spark, root)
    return E.audit_vm_segments(t.conn_groups, resolve_group_paths(t.conn_groups),
                               project_slots(spark, root), V.list_vm_nics(t.captures))


def project_last_use(spark: SparkSession, root: str) -> DataFrame:
    """When each project was last used, to ask owners of idle ones for their address."""
    t = Tables(spark, root)
    return last_use(project_slots(spark, root), t.auth_events, t.vpn_versions, t.conn_groups,
                    resolve_group_paths(t.conn_groups), V.list_vms(t.captures))


def sync_vm_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Match the catalog's VM entries with the VMs listed, as a new catalog version."""
    t = Tables(spark, root)
    resources = M.default_resources(default_project(spark, root), t.conn_groups)
    return E.sync_vm_catalog(_catalog(t), V.list_vms(t.captures), resources,
                             out_dir or work_dir(spark, "catalog-sync-vms"))


def capture_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age of each host's newest capture of every kind, flagging stale inventory."""
    return V.capture_freshness(Tables(spark, root).captures)


def vm_config_changes(spark: SparkSession, root: str) -> DataFrame:
    """Settings added, removed or changed between consecutive configurations of each VM."""
    return V.vm_config_changes(Tables(spark, root).captures)
