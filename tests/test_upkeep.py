"""Jobs that keep the fleet in order: each leaves nothing to do for a second run.

Rows written in these tests are made up for them.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import duckdb
import pytest
from conftest import rows

from rackline.operators import acceptance, network, profiles, vm_entries
from rackline.operators.catalog import check_constraints
from rackline.operators.jobs import enrolment_outcomes, enrolment_steps
from rackline.plans import catalog, events, inventory, inventory_sql
from rackline.sources.tables import CATALOG_TABLES, SCHEMAS, Tables

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _with_version(old: str, out_dir: str, folder) -> str:
    """A folder of tables in which those written to ``out_dir`` replace the old ones."""
    folder.mkdir()
    for name in SCHEMAS:
        new = os.path.join(out_dir, f"{name}.parquet")
        source = new if os.path.exists(new) else os.path.join(old, f"{name}.parquet")
        os.symlink(source, folder / f"{name}.parquet")
    return str(folder)


def _findings(spark, folder: str) -> set:
    t = Tables(spark, folder)
    return set(rows(check_constraints(*[getattr(t, n) for n in CATALOG_TABLES]),
                    "table_name", "rule", "key"))


def _duck(sql: str, folder: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("auth_events", "captures"):
        con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
                   for r in con.sql(sql).fetchall()), key=repr)


def test_retired_projects_leave_their_resources(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    moved = catalog.retire_projects(spark, tables, out).collect()
    after = _with_version(tables, out, tmp_path / "after")
    groups = {r["group_id"]: r["parent_id"] for r in Tables(spark, after).conn_groups.collect()}
    assert moved and all(groups[r["group_id"]] == r["new_parent_id"] for r in moved)
    below = {r["group_id"] for r in moved}
    conns = Tables(spark, tables).connections.filter(
        f"group_id IN ({','.join(map(str, below))})").count()
    assert Tables(spark, after).connections.filter(
        f"group_id IN ({','.join(map(str, below))})").count() == conns
    assert catalog.retire_projects(spark, after, str(tmp_path / "again")).count() == 0
    assert _findings(spark, after) <= _findings(spark, tables)


def test_synced_vm_entries_are_all_kept(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    assert inventory.sync_vm_catalog(spark, tables, out).count() > 0
    after = _with_version(tables, out, tmp_path / "after")
    again = inventory.sync_vm_catalog(spark, after, str(tmp_path / "again"))
    assert {(r["action"], r["surplus"]) for r in again.collect()} == {("keep", 0)}
    assert _findings(spark, after) <= _findings(spark, tables)


def test_vm_sync_plan(spark):
    vms = spark.createDataFrame(
        [("h", 1, "new"), ("h", 2, "renamed"), ("h", 9, "PAGW-x")],
        "host string, vm_id long, name string")
    groups = spark.createDataFrame(
        [(5, 1, "<vm-2 on h, old>"), (6, 1, "<vm-2 on h, renamed>"), (7, 1, "<vm-3 on h, gone>"),
         (8, 1, "<vm-3 on other, left alone>")], SCHEMAS["conn_groups"])
    plan = vm_entries.plan_vm_sync(vms, groups, spark.createDataFrame([], SCHEMAS["connections"]),
                                   spark.createDataFrame([], SCHEMAS["conn_params"]))
    assert rows(plan.drop("vm_name")) == [("h", 1, "add", None, 0), ("h", 2, "repair", 5, 1),
                                          ("h", 3, "remove", 7, 0)]


def test_extended_pool_is_complete(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    old = Tables(spark, tables).slots
    added = catalog.extend_slot_pool(spark, tables, out)
    top = old.agg({"slot_id": "max"}).first()[0]
    n = added.count()
    numbers = added.selectExpr("min(slot_id)", "max(slot_id)", "count(DISTINCT slot_id)").first()
    assert tuple(numbers) == (top + 1, top + n, n)
    after = _with_version(tables, out, tmp_path / "after")
    new = Tables(spark, after).slots
    assert old.exceptAll(new).isEmpty() and new.count() == old.count() + n
    assert new.filter(f"slot_id > {top} AND environment LIKE '%PAGW_PASSWORD%'").isEmpty()
    assert catalog.extend_slot_pool(spark, after, str(tmp_path / "again")).isEmpty()


def _faults(content: str) -> bool:
    """The peer rule, line by line."""
    section, peers = None, []
    for line in (x.strip() for x in content.split("\n")):
        if line.startswith("["):
            section = line
            if line == "[Peer]":
                peers.append(None)
        elif section == "[Peer]" and line.startswith("AllowedIPs = ") and peers[-1] is None:
            peers[-1] = line[13:].split("/")[0].strip()
    ips = [p for p in peers if p is not None]
    return len(set(ips)) < len(ips) or any(
        not re.fullmatch(r"192\.168\.213\.\d{1,3}", ip) or ip == "192.168.213.1" for ip in ips)


def test_vpn_files_roll_back_to_the_last_sound_version(spark, tables, tmp_path):
    history: dict[str, list] = {}
    for r in Tables(spark, tables).vpn_versions.filter("file = 'wg0.conf'").collect():
        history.setdefault(r["project"], []).append((r["ts"], r["version_id"], r["content"]))
    want = []
    for project, versions in history.items():
        faulty = [_faults(v[2]) for v in sorted(versions)]
        ids = [v[1] for v in sorted(versions)]
        if faulty[-1]:
            sound = max((i for i, bad in enumerate(faulty) if not bad), default=None)
            want.append((project, ids[-1], None, None) if sound is None else
                        (project, ids[-1], ids[sound], len(ids) - 1 - sound))
    out = str(tmp_path / "out")
    assert rows(events.roll_back_vpn_files(spark, tables, out)) == sorted(want, key=repr)
    after = _with_version(tables, out, tmp_path / "after")
    again = events.roll_back_vpn_files(spark, after, str(tmp_path / "again"))
    assert again.filter("restore_id IS NOT NULL").isEmpty()


def test_restores_hold_the_cleaned_source(spark, tables):
    t = Tables(spark, tables)
    ready = events.prepare_restores(spark, tables).filter("status = 'ready'").cache()
    assert not ready.isEmpty()
    docs = ready.selectExpr("profile", "host", "exported_at",
                            "encode(xml, 'ISO-8859-1') AS content")
    parsed = profiles.parse_profiles(docs)
    assert parsed.filter("NOT ok").isEmpty()
    columns = ["profile", "exported_at", "component_path", "name", "value"]
    got = parsed.filter("name IS NOT NULL").select(columns)
    source = t.profile_docs.join(ready.select("profile", "exported_at"),
                                 ["profile", "exported_at"], "left_semi")
    want = profiles.sanitize_profiles(profiles.ingest_profiles(source)).filter(
        "name IS NOT NULL").select(columns)
    assert rows(got.distinct()) == rows(want.distinct())


def test_confirmed_settings_equal_sql(spark, tables):
    assert rows(inventory.confirm_setting_changes(spark, tables)) == _duck(
        inventory_sql.CONFIRM_SETTING_CHANGES_SQL, tables)


def test_vm_segments(spark):
    groups = spark.createDataFrame([(10, 1, "<vm-1 on h, a>"), (11, 1, "<vm-2 on h, b>")],
                                   SCHEMAS["conn_groups"])
    paths = spark.createDataFrame([(10, 2), (11, 3)], "group_id long, project_id long")
    slots = spark.createDataFrame(
        [(p, p, f'PAGW_MGMT_VLAN="7" PAGW_MGMT_VLAN="{v}" ') for p, v in
         [(2, "100"), (3, "200"), (4, "200"), (5, "none")]],
        "group_id long, slot_id long, environment string")
    nics = spark.createDataFrame([("h", 1, 100), ("h", 1, 200), ("h", 1, 200), ("h", 2, None)],
                                 "host string, vm_id long, tag int")
    assert rows(vm_entries.audit_vm_segments(groups, paths, slots, nics)) == [
        (10, "h", 1, 2, True, 2), (11, "h", 2, 3, False, 0)]


def test_server_with_every_proof_is_accepted(spark):
    captures = spark.createDataFrame([("good", "sysinfo"), ("bare", "sysinfo")],
                                     "host string, kind string")
    parsed = spark.createDataFrame(
        [("good", True, T0, i, f, n, v)
         for i, (f, n, v) in enumerate(profiles.SECURITY_BASELINE)],
        "host string, ok boolean, exported_at timestamp, pos int, fqdd string, name string, "
        "value string")
    outcomes = spark.createDataFrame([("good", "export", "completed")],
                                     "host string, direction string, outcome string")
    names = ["VGA output", "Dashboard", "Firmware reset", "Factory defaults"]
    connections = spark.createDataFrame(
        [(i, 1, n, "vnc" if i == 0 else "ssh", None, None) for i, n in enumerate(names)],
        SCHEMAS["connections"])
    params = spark.createDataFrame(
        [(0, "hostname", "good"), (0, "port", "5901")]
        + [(i, "command", "idrac-ssh.sh -h good -u u -p p") for i in (1, 2, 3)],
        SCHEMAS["conn_params"])
    assert rows(acceptance.accept_servers(captures, parsed, outcomes, connections, params)) == [
        ("bare", 10, [10, 20, 30, 40, 60]), ("good", 0, [])]


def test_peers_are_read_within_sections(spark):
    text = ("[Interface]\nAllowedIPs = 1.1.1.1/32\n\n  [Peer]\r\n#AllowedIPs = 2.2.2.2/32\n"
            "#[Peer]\n  AllowedIPs = 192.168.213.4/32\r\n[Peer]\n[Peer]\nAllowedIPs = 3.3.3.3")
    files = spark.createDataFrame([("p", text)], "project string, content string")
    assert rows(network.peer_addresses(files)) == [("p", 1, "192.168.213.4"), ("p", 3, "3.3.3.3")]


def test_a_good_run_follows_a_failed_one(spark):
    def step(minute: int, stage: str, ok: bool = True):
        return "h", T0 + dt.timedelta(minutes=minute), stage, ok

    steps = spark.createDataFrame(
        [step(0, "security"), step(1, "users", False), step(2, "vnc", False),
         step(300, "security"), step(301, "vnc"), step(302, "users"), step(303, "profile"),
         step(900, "security")], "host string, ts timestamp, stage string, ok boolean")
    assert rows(enrolment_outcomes(steps), "run_id", "failed_stage", "code") == [
        ("h#1", "vnc", 20), ("h#2", None, 0), ("h#3", None, None)]


def test_enrolment_steps_need_an_acknowledgement(spark):
    captures = spark.createDataFrame(
        [(i, "h", None, None, "command_reply", f"racadm set iDRAC.{s} 1", T0, out)
         for i, (s, out) in enumerate([("IPMILan.Enable", "\n\n"),
                                       ("VNCServer.Enable", "modified successfully\n")])],
        SCHEMAS["captures"])
    steps = enrolment_steps(captures, spark.createDataFrame([], SCHEMAS["job_events"]))
    assert rows(steps, "stage", "ok") == [("users", False), ("vnc", True)]


def test_times_do_not_depend_on_the_session_zone(spark, tables):
    def read():
        return [rows(job(spark, tables).selectExpr(*columns)) for job, columns in (
            (inventory.list_snapshots, ["name", "CAST(taken_at AS long)"]),
            (inventory.backup_retention, ["name", "CAST(taken_at AS long)"]),
            (events.distinct_sources_daily_approx, ["gateway", "CAST(day AS string)", "sources"]),
            (events.auth_failures_hourly_batch, ["gateway", "CAST(hour_start AS long)"]))]
    utc = read()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert read() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
