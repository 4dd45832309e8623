"""Event, profile and VPN-file jobs: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.operators import auth as A
from rackline.operators import jobs as J
from rackline.operators import network as N
from rackline.operators import profiles as P
from rackline.operators.acceptance import accept_servers as accept
from rackline.operators.inventory import profile_names
from rackline.session import work_dir
from rackline.sources.tables import Tables


def job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return J.job_outcomes(Tables(spark, root).job_events)


def job_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    events = Tables(spark, root).job_events
    return J.job_duration_quantiles(events, J.job_outcomes(events))


def auth_bursts(spark: SparkSession, root: str) -> DataFrame:
    return A.auth_bursts(Tables(spark, root).auth_events)


def top_failing_sources(spark: SparkSession, root: str) -> DataFrame:
    return A.top_failing_sources(Tables(spark, root).auth_events)


def auth_failures_hourly_batch(spark: SparkSession, root: str) -> DataFrame:
    return A.auth_failures_hourly(Tables(spark, root).auth_events)


def distinct_sources_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_sources_daily_approx(Tables(spark, root).auth_events)


def ingest_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Attribute rows of all well-formed profiles; malformed ones go to a quarantine table."""
    out_dir = out_dir or work_dir(spark, "profiles")
    return P.ingest_profiles(Tables(spark, root).profile_docs, out_dir)


def _attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows, parsed once into the shared folder however often a job reads them."""
    return P.ingest_profiles(Tables(spark, root).profile_docs, work_dir(spark, "profiles"))


def parsed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every document with its parse result, parsed once into the shared folder."""
    path = work_dir(spark, "parsed-profiles")
    P.parse_profiles(Tables(spark, root).profile_docs).write.parquet(path)
    return spark.read.parquet(path)


def write_profiles(spark: SparkSession, root: str) -> DataFrame:
    return P.write_profiles(_attributes(spark, root))


def sanitize_profiles(spark: SparkSession, root: str) -> DataFrame:
    return P.sanitize_profiles(_attributes(spark, root))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_drift(_attributes(spark, root))


def audit_settings(spark: SparkSession, root: str) -> DataFrame:
    return P.audit_settings(parsed_profiles(spark, root))


def repair_server_settings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Controller commands that restore the security baseline, with a file for each server."""
    return P.repair_server_settings(parsed_profiles(spark, root),
                                    out_dir or work_dir(spark, "repairs"))


def vpn_config_history(spark: SparkSession, root: str) -> DataFrame:
    return N.vpn_config_history(Tables(spark, root).vpn_versions)


def audit_vpn_peers(spark: SparkSession, root: str) -> DataFrame:
    return N.audit_vpn_peers(Tables(spark, root).vpn_versions)


def roll_back_vpn_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Restore faulty WireGuard files as new versions; returns what was restored for whom."""
    return N.roll_back_vpn_files(Tables(spark, root).vpn_versions,
                                 out_dir or work_dir(spark, "vpn-rollback"))


def prepare_restores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned firmware profile that each server's controller is to import."""
    t = Tables(spark, root)
    return P.prepare_restores(profile_names(t.captures), t.profile_docs,
                              out_dir or work_dir(spark, "restores"))


def accept_servers(spark: SparkSession, root: str) -> DataFrame:
    """Whether the records prove that each server is enrolled, and which stages are open."""
    t = Tables(spark, root)
    submitted = (t.job_events.filter("phase = 'submit'").select("event_id", "direction")
                 .dropDuplicates(["event_id"]))
    outcomes = J.job_outcomes(t.job_events).join(submitted, "event_id")
    return accept(t.captures, parsed_profiles(spark, root), outcomes, t.connections,
                  t.conn_params)


def classify_addresses(spark: SparkSession, root: str) -> DataFrame:
    return N.classify_addresses(N.gateway_addresses(Tables(spark, root).vpn_versions))


def active_bans(spark: SparkSession, root: str) -> DataFrame:
    """The sources banned on each gateway at its newest login time."""
    return A.active_bans(Tables(spark, root).auth_events)
