"""Parsing recorded device output: latest capture, lines and inventory jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rackline.operators import commands as K
from rackline.operators import inventory as V
from rackline.sources.captures import latest_lines
from tests.conftest import rows

T0 = dt.datetime(2026, 2, 1)
SCHEMA = ("capture_id long, host string, vm_id long, storage string, kind string, "
          "command string, ts timestamp, output string")


def caps(spark, items):
    data = [(i + 1, h, vm, st, kind, None, T0 + dt.timedelta(minutes=m), out)
            for i, (h, vm, st, kind, m, out) in enumerate(items)]
    return spark.createDataFrame(data, SCHEMA)


def test_latest_capture_and_line_rules(spark):
    c = caps(spark, [("h", 1, None, "vm_config", 0, "old\n"),
                     ("h", 1, None, "vm_config", 5, "a\r\nb\n\nc\n"),
                     ("h", 2, None, "vm_config", 1, ""),
                     ("h", None, None, "vm_list", 1, None)])
    got = rows(latest_lines(c), "vm_id", "line_no", "line")
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, "c")]


def test_profile_name_from_mac(spark):
    c = caps(spark, [("10.0.0.9", None, None, "sysinfo", 0,
                      "RAC Information:\r\nMAC Address             = 02:00:00:ab:cd:ef\r\n")])
    assert rows(V.profile_names(c)) == [("10.0.0.9", "02-00-00-AB-CD-EF",
                                         "idrac-02-00-00-AB-CD-EF.xml")]


def test_vm_description_and_drives(spark):
    cfg = ("description: Owner%3A%20ops+team%0A:more\nide2: local:iso/a.iso,media=cdrom\n"
           "name: web\nnet0: virtio=bc:24:11:3e:2b:e2,bridge=vmbr1,tag=723\n"
           "net3: e1000=BC:24:11:00:00:01,bridge=vmbr0\n")
    c = caps(spark, [("pve1", 101, None, "vm_config", 0, cfg),
                     ("pve1", 102, None, "vm_config", 0, "cores: 2\n")])
    described = dict((vm, (n, d, f)) for _, vm, n, d, f in rows(V.describe_vms(c)))
    assert described[101] == ("web", "Owner: ops+team\n", True)
    assert described[102] == (None, None, False)
    assert rows(V.list_optical_drives(c)) == [("pve1", 101, 1, "ide2", "local:iso/a.iso")]
    nics = rows(V.list_vm_nics(c))
    assert nics == [("pve1", 101, "net0", "virtio", "BC:24:11:3E:2B:E2", "vmbr1", 723),
                    ("pve1", 101, "net3", "e1000", "BC:24:11:00:00:01", "vmbr0", None)]
    plan = rows(V.enrol_vm_plan(V.describe_vms(c)), "vm_id", "code", "group_name", "vnc_port")
    assert plan == [(101, 0, "<vm-101 on pve1, web>", 6001), (102, 1, None, None)]


def test_snapshots_keep_tool_made_only(spark):
    out = ("`-> Snap-2024-01-02-03h-04min-05sec  2024-01-02 03:04:05  x\n"
           "  `-> manual  2024-01-03 00:00:00 x\n   `-> current   You are here!\n")
    c = caps(spark, [("pve1", 7, None, "snapshot_list", 0, out)])
    got = rows(V.list_snapshots(c))
    assert got == [("pve1", 7, 1, "Snap-2024-01-02-03h-04min-05sec", dt.datetime(2024, 1, 2, 3, 4, 5))]


def test_mounted_image(spark):
    c = caps(spark, [("a", None, None, "remote_image", 0, "UserName \nShareName //h/iso/a.iso\n"),
                     ("b", None, None, "remote_image", 0, "Remote File Share is Disabled\n")])
    assert rows(V.mounted_images(c)) == [("a", "a.iso"), ("b", "(none)")]


def test_gateway_vm_needs_exact_name(spark):
    listing = ("      VMID NAME          STATUS  MEM(MB) BOOTDISK(GB) PID\n"
               "       201 PAGW-xyzxyz   running 2048 10.00 1\n"
               "       202 PAGW-xyz      running 2048 10.00 2\n")
    c = caps(spark, [("pve1", None, None, "vm_list", 0, listing)])
    projects = spark.createDataFrame([(5, "xyz", 1, "10.0.0.1", 'PAGW_HOST="pve1" '),
                                      (6, "abc", 2, "10.0.0.2", 'PAGW_HOST="pve1" ')],
                                     "group_id long, project string, slot_id long, ip string, "
                                     "environment string")
    got = rows(V.find_gateway_vms(projects, c))
    assert got == [(5, "xyz", "pve1", 202), (6, "abc", "pve1", None)]


def test_nic_allocation_fills_gaps(spark):
    usage = spark.createDataFrame([("g", 1, 0), ("g", 1, 1), ("g", 1, 3)],
                                  "host string, vm_id long, index int")
    reqs = spark.createDataFrame([("g", 1, 1), ("g", 1, 2)], "host string, vm_id long, request_no int")
    assert rows(V.allocate_nics(usage, reqs)) == [("g", 1, 1, "net2"), ("g", 1, 2, "net4")]
    full = spark.createDataFrame([("g", 2, i) for i in range(32)], "host string, vm_id long, index int")
    one = spark.createDataFrame([("g", 2, 1)], "host string, vm_id long, request_no int")
    assert rows(V.allocate_nics(full, one)) == [("g", 2, 1, None)]


def test_backup_runs_and_retention(spark):
    backups = spark.createDataFrame(
        [("h", "s", 1, 1, "a", "vzdump-qemu-1-2026_01_01-00_00_00.vma.zst"),
         ("h", "s", 1, 2, "a", "vzdump-qemu-1-2026_01_03-00_00_00.vma.zst"),
         ("h", "s", 1, 3, "b", "vzdump-qemu-1-2026_01_02-00_00_00.vma.zst"),
         ("h", "s", 1, 4, "a", "vzdump-qemu-1-bad.vma.zst")],
        "host string, storage string, vm_id long, pos int, prefix string, name string")
    assert rows(V.backup_prefixes(backups)) == [("h", 1, 1, "a", 2), ("h", 1, 2, "b", 1),
                                                ("h", 1, 3, "a", 1)]
    ranked = {n: (r, k) for _, _, _, n, _, r, k in rows(V.backup_retention(backups))}
    assert ranked["vzdump-qemu-1-2026_01_03-00_00_00.vma.zst"] == (1, True)
    assert ranked["vzdump-qemu-1-2026_01_02-00_00_00.vma.zst"] == (2, True)
    assert ranked["vzdump-qemu-1-bad.vma.zst"] == (4, False)


def test_image_library_rules(spark):
    files = spark.createDataFrame([("lib", n) for n in ["a.iso", ".h.iso", "B.ISO", "sub/c.iso",
                                                        "with space.iso"]],
                                  "library string, name string")
    assert rows(V.image_files(files)) == [("lib", "a.iso", False), ("lib", "with space.iso", True)]


def test_driver_command_parsing(spark):
    # Made-up console command lines and secret references for the test.
    cmds = ["idrac-ssh.sh -h h -u op -p secret-ref-1",
            "idrac-ssh.sh -h h: -u op -p secret-ref-1",
            "idrac-ssh.sh  -h h:2222 -u op -p secret-ref-1 -h h2",
            "idrac-ssh.sh -h a:b:c -u op -p secret-ref-1",
            "idrac-ssh.sh -h h -u op",
            "idrac-ssh.sh -h h -x 1 -u op -p s",
            "idrac-ssh.sh -h h -u op -p",
            "proxmox-ve-ssh.sh -h pve -u root -p secret-ref-2 ",
            "proxmox-ve-ssh.sh -h pve -u root -p secret-ref-2 -m 101 ",
            "operators-menu.sh"]
    params = spark.createDataFrame([(i, "command", c) for i, c in enumerate(cmds)],
                                   "connection_id long, name string, value string")
    got = {r[0]: r[1:] for r in rows(K.parse_driver_commands(params),
                                     "connection_id", "host", "port", "vm_id", "error")}
    assert got[0] == ("h", 22, None, None) and got[1] == ("h", 22, None, None)
    assert got[2] == ("h2", 22, None, None)
    assert got[3][-1] == "bad_host" and got[4][-1] == "missing_password"
    assert got[5][-1] == "unknown_option" and got[6][-1] == "missing_argument"
    assert got[7][-1] == "missing_vm" and got[8] == ("pve", 22, 101, None)
    assert 9 not in got
    keys = dict(rows(K.resource_keys(K.parse_driver_commands(params))))
    assert keys[8] == "pve-101" and keys[0] == "h"


def test_reply_checks(spark):
    c = caps(spark, [("h", None, None, "command_reply", 0, ""),
                     ("h", None, None, "command_reply", 1, "Object value modified successfully\n\n"),
                     ("h", None, None, "setting_get", 2, "ERROR: RAC1017\n"),
                     ("h", None, None, "command_reply", 3, None)])
    got = rows(K.classify_command_results(c), "capture_id", "ack", "submit")
    assert got == [(1, False, True), (2, True, True), (3, False, False), (4, False, True)]


def test_capture_freshness_matches_reference_sql(spark, sf001):
    import duckdb

    from rackline.operators.inventory import capture_freshness
    from rackline.plans.inventory_sql import CAPTURE_FRESHNESS_SQL
    from rackline.sources.tables import Tables
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW captures AS SELECT * FROM '{sf001}/captures.parquet'")
    rel = con.execute(CAPTURE_FRESHNESS_SQL)
    want = sorted((tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                         if isinstance(v, dt.datetime) and v.tzinfo else v for v in r)
                   for r in rel.fetchall()), key=repr)
    got = capture_freshness(Tables(spark, sf001).captures)
    assert [d[0] for d in rel.description] == got.columns
    assert rows(got) == want
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)


def test_vm_config_changes_equal_replay(spark, sf001):
    """Changes equal a capture-by-capture replay of each VM's readable configurations."""
    import re

    import pyarrow.parquet as pq

    from rackline.operators.inventory import CONFIG_SETTING, vm_config_changes
    from rackline.sources.tables import Tables
    caps = pq.read_table(f"{sf001}/captures.parquet").to_pandas()
    caps = caps[(caps.kind == "vm_config") & caps.vm_id.notna()].drop_duplicates("capture_id")
    pattern = re.compile(CONFIG_SETTING.replace(r"\A", "^").replace(r"\z", "$"))
    expected = []
    for (host, vm), grp in caps.groupby(["host", "vm_id"]):
        prev = None
        for r in grp.sort_values(["ts", "capture_id"]).itertuples(index=False):
            body = re.sub(r"\r?\n$", "", r.output or "")
            cur = {}
            for line in re.split(r"\r?\n", body) if body else []:
                m = pattern.match(line)
                if m and m.group(1) not in cur:
                    cur[m.group(1)] = m.group(2)
            if not cur:
                continue
            if prev is not None:
                pid, old = prev
                for k in set(old) | set(cur):
                    if old.get(k) != cur.get(k):
                        kind = ("added" if k not in old else "removed" if k not in cur
                                else "changed")
                        expected.append((host, int(vm), int(r.capture_id), int(pid), k,
                                         old.get(k), cur.get(k), kind))
            prev = (r.capture_id, cur)
    got = vm_config_changes(Tables(spark, sf001).captures)
    assert got.columns == ["host", "vm_id", "capture_id", "ts", "prev_capture_id", "key",
                           "old_value", "new_value", "change"]
    assert rows(got, "host", "vm_id", "capture_id", "prev_capture_id", "key", "old_value",
                "new_value", "change") == sorted(expected, key=repr)
    assert {e[-1] for e in expected} == {"added", "removed", "changed"}


def test_missing_vm_ids_match_each_other(spark):
    described = spark.createDataFrame([("h", None, "a"), ("h", 7, "b")],
                                      "host string, vm_id long, name string")
    one = described.select("host", "vm_id")
    retention = one.withColumn("taken_at", F.lit(None).cast("timestamp")).limit(0)
    got = V.vm_inventory(described, one, one.union(one), retention)
    assert rows(got, "name", "drives", "snapshots") == [("a", 1, 2), ("b", 1, 2)]
    usage = one.withColumn("index", F.lit(0))
    nics = V.allocate_nics(usage, one.withColumn("request_no", F.lit(1)))
    assert rows(nics, "nic") == [("net1",), ("net1",)]


def test_wanted_gateway_without_a_host_is_not_unexpected(spark):
    specs = spark.createDataFrame([("PAGW-a", None, 1)],
                                  "vm_name string, host string, group_id long")
    vms = spark.createDataFrame([("PAGW-a", "h"), ("PAGW-b", "h")], "name string, host string")
    assert rows(V.gateway_fleet_reconcile(specs, vms), "vm_name", "status") == [
        ("PAGW-a", "misplaced"), ("PAGW-b", "unexpected")]
