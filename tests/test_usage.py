"""Last use of projects and repair commands, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

from rackline.operators import profiles as P
from rackline.operators.usage import project_last_use
from rackline.session import work_dir
from rackline.sources.tables import SCHEMAS
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 1)


def day(n):
    return T0 + dt.timedelta(days=n)


def test_last_use_of_projects(spark):
    slots = spark.createDataFrame([(1, "a", "10.0.0.1"), (2, "b", "10.0.0.2"), (3, "c", "10.0.0.3"),
                                   (4, "d", "10.0.0.4")], "group_id long, project string, ip string")
    logins = spark.createDataFrame([
        (1, "PAGW-a", "1.1.1.1", day(2), "u", False), (2, "PAGW-a", "1.1.1.1", day(5), "u", True),
        (3, "PAGW-a", "127.0.0.1", day(6), "u", False), (4, "PAGW-B", "1.1.1.1", day(7), "u", False),
        (5, "PAGW-x", "1.1.1.1", day(10), None, True)], SCHEMAS["auth_events"])
    versions = spark.createDataFrame([
        (1, "a", "wg0.conf", day(0), "x"), (2, "a", "wg0.conf", day(3), "y"),
        (3, "a", "wg0.conf", day(4), "y"), (4, "b", "wg0.conf", day(9), "x"),
        (5, "c", "wg0.conf", day(1), "x"), (6, "c", "wg0.conf", day(12), "y")],
        SCHEMAS["vpn_versions"])
    groups = spark.createDataFrame([
        (11, 1, "<vm-100 on h, one>"), (12, 1, "<vm-100 on h, again>"), (13, 1, "<vm-101 on h, off>"),
        (14, 2, "<vm-100 on other, gone>"), (15, 9, "<vm-100 on h, orphan>")], SCHEMAS["conn_groups"])
    paths = spark.createDataFrame([(11, 1), (12, 1), (13, 1), (14, 2), (15, None)],
                                  "group_id long, project_id long")
    vms = spark.createDataFrame([("h", 100, "running"), ("h", 101, "stopped")],
                                "host string, vm_id long, status string")
    got = rows(project_last_use(slots, logins, versions, groups, paths, vms))
    assert got == [(1, "a", "10.0.0.1", day(2), day(3), 1, 7), (2, "b", "10.0.0.2", None, None, 0, None),
                   (3, "c", "10.0.0.3", None, day(12), 0, 0), (4, "d", "10.0.0.4", None, None, 0, None)]


def test_repair_commands_switch_the_lifecycle_controller_off_first(spark):
    def profile(host, changed):
        parts = {}
        for fqdd, name, value in P.SECURITY_BASELINE:
            value = changed.get(name, value)
            if value is not None:
                parts.setdefault(fqdd, []).append(f'<Attribute Name="{name}">{value}</Attribute>')
        body = "".join(f'<Component FQDD="{f}">{"".join(a)}</Component>' for f, a in parts.items())
        return (f"idrac-{host}.xml", host, T0,
                bytearray(f"<SystemConfiguration>{body}</SystemConfiguration>".encode()))

    docs = spark.createDataFrame([
        profile("sound", {}),
        profile("odd", {"VNCServer.1#Enable": "Disabled", "VNCServer.1#Port": "1", "Users.3#UserName": None,
                        "LCAttributes.1#LifecycleControllerState": "Enabled",
                        "IPMILan.1#PrivLimit": "User", "OS-BMC.1#AdminState": "Enabled"})],
        SCHEMAS["profile_docs"])
    out_dir = work_dir(spark, "test-repairs")
    got = rows(P.repair_server_settings(P.parse_profiles(docs), out_dir))
    assert [(h, s) for h, s, _ in got] == [("odd", i) for i in range(1, 7)]
    commands = [c for *_, c in got]
    assert commands[0] == "racadm set LifecycleController.LCAttributes.LifecycleControllerState 0"
    assert set(commands[1:]) == {
        "racadm set iDRAC.VNCServer.Enable 1", "racadm set iDRAC.VNCServer.Port 5901",
        "racadm set iDRAC.Users.3.UserName bms-operator", "racadm set iDRAC.IPMILan.PrivLimit 3",
        "racadm set iDRAC.OS-BMC.AdminState 0"}
    file, = glob.glob(f"{out_dir.removeprefix('file:')}/files/host=*/part-*.txt")
    with open(file) as lines:
        assert lines.read().splitlines() == commands
