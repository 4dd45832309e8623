"""Firmware profiles: parsing, rebuilding, sanitizing, drift and the security audit."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from rackline.operators import profiles as P
from rackline.sources.tables import Tables
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 1)
# A made-up firmware profile for the test, with a commented-out password line.
DOC = """<SystemConfiguration Model="X">
<!-- <Attribute Name="Users.3#Password">******</Attribute> -->
<Component FQDD="iDRAC.Embedded.1">
<Attribute Name="Users.3#UserName">bms-operator</Attribute>
<Attribute Name="VNCServer.1#Enable">Enabled</Attribute>
<Attribute Name="ServerInfo.1#Location">Salle R\xe9 &amp; co</Attribute>
<Attribute Name="Empty"></Attribute>
</Component>
<Component FQDD="RAID.Integrated.1-1">
<Attribute Name="RAIDresetConfig">False</Attribute>
<Attribute Name="RAIDforeignConfig">Clear</Attribute>
<Component FQDD="Disk.Virtual.0:RAID.Integrated.1-1"><Attribute Name="Size">1</Attribute></Component>
</Component>
<Component FQDD="RAID.Slot.2-1"><Attribute Name="RAIDforeignConfig">Clear</Attribute></Component>
<Component FQDD="NIC.1"></Component>
</SystemConfiguration>"""


def docs(spark, contents):
    data = [(f"idrac-{i}.xml", f"10.0.0.{i}", T0 + dt.timedelta(days=i), c.encode("latin-1"))
            for i, c in enumerate(contents)]
    return spark.createDataFrame(data, "profile string, host string, exported_at timestamp, "
                                       "content binary")


def test_parse_rows_and_quarantine(spark):
    df = docs(spark, [DOC, DOC[:200]])
    parsed = P.parse_profiles(df)
    assert parsed.filter(~F.col("ok")).select("profile").collect()[0][0] == "idrac-1.xml"
    attrs = P.ingest_profiles(df)
    got = {(tuple(p), pos): (n, v) for p, pos, n, v in
           rows(attrs, "component_path", "pos", "name", "value")}
    assert got[(("iDRAC.Embedded.1",), 3)] == ("ServerInfo.1#Location", "Salle R\xe9 & co")
    assert got[(("iDRAC.Embedded.1",), 4)] == ("Empty", None)
    assert got[(("RAID.Integrated.1-1", "Disk.Virtual.0:RAID.Integrated.1-1"), 1)] == ("Size", "1")
    assert got[(("NIC.1",), None)] == (None, None)
    assert attrs.filter(F.col("name") == "Users.3#Password").count() == 0


def test_write_then_ingest_round_trips(spark, sf001):
    attrs = P.ingest_profiles(Tables(spark, sf001).profile_docs)
    again = P.ingest_profiles(P.xml_to_docs(P.write_profiles(attrs)))
    assert rows(attrs) == rows(again)


def test_sanitize_rules_and_idempotence(spark):
    attrs = P.ingest_profiles(docs(spark, [DOC]))
    once = P.sanitize_profiles(attrs)
    got = {(tuple(p), n): v for p, n, v in rows(once, "component_path", "name", "value")}
    assert (("iDRAC.Embedded.1",), "Users.3#UserName") not in got
    assert got[(("iDRAC.Embedded.1",), "VNCServer.1#Enable")] == "Disabled"
    assert got[(("RAID.Integrated.1-1",), "RAIDresetConfig")] == "True"
    assert (("RAID.Integrated.1-1",), "RAIDforeignConfig") not in got
    assert (("RAID.Integrated.1-1", "Disk.Virtual.0:RAID.Integrated.1-1"), "Size") not in got
    assert got[(("RAID.Slot.2-1",), "RAIDforeignConfig")] == "Clear"
    assert rows(P.sanitize_profiles(once)) == rows(once)


def test_drift_between_first_and_latest(spark):
    later = DOC.replace("bms-operator", "root").replace(
        '<Attribute Name="Empty"></Attribute>', '<Attribute Name="New">1</Attribute>')
    df = docs(spark, [DOC, DOC, later]).withColumn("profile", F.lit("same.xml"))
    got = rows(P.profile_drift(P.ingest_profiles(df)), "name", "expected", "actual", "change")
    assert got == sorted([("Empty", None, None, "removed"), ("New", None, "1", "added"),
                          ("Users.3#UserName", "bms-operator", "root", "changed")], key=repr)


def test_audit_counts(spark):
    out = rows(P.audit_settings(P.parse_profiles(docs(spark, [DOC]))))
    host, checked, mismatched, missing, compliant = out[0]
    assert (checked, mismatched, missing, compliant) == (19, 0, 17, False)


def test_account_plan(spark):
    servers = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",)], "host string")
    plan = dict(rows(P.plan_accounts(servers), "attribute", "value"))
    assert len(plan) == 30
    assert plan["iDRAC.Users.4.Privilege"] == "0x1ff" and plan["iDRAC.Users.5.UserName"] == "bms-monitor"
    assert plan["iDRAC.Users.3.Password"] is None and plan["iDRAC.Users.5.IpmiLanPrivilege"] == "3"


def test_nested_reset_component_is_dropped_with_the_outer_one(spark):
    outer, inner = ["RAID.1"], ["RAID.1", "RAID.2"]
    rows_in = [("p", None, path, path[-1], i, name, "x") for i, (path, name) in enumerate(
        [(outer, "RAIDresetConfig"), (outer, "Other"), (inner, "RAIDresetConfig")])]
    attributes = spark.createDataFrame(
        [(p, dt.datetime(2026, 1, 5), c, f, i, n, v) for p, _, c, f, i, n, v in rows_in],
        "profile string, exported_at timestamp, component_path array<string>, fqdd string, "
        "pos int, name string, value string")
    assert rows(P.sanitize_profiles(attributes), "fqdd", "name", "value") == [
        ("RAID.1", "RAIDresetConfig", "True")]


def test_written_text_keeps_every_character(spark):
    value = "line\r\nend € 漢"
    attributes = spark.createDataFrame(
        [("p", dt.datetime(2026, 1, 5), ["A"], "A", 1, "N€", value)],
        "profile string, exported_at timestamp, component_path array<string>, fqdd string, "
        "pos int, name string, value string")
    again = P.ingest_profiles(P.xml_to_docs(P.write_profiles(attributes)))
    assert rows(again, "name", "value") == [("N€", value)]


def test_parser_passes_rows_on_before_the_batch_is_done(monkeypatch):
    monkeypatch.setattr(P, "ROWS_AT_ONCE", 20)
    n = 40
    docs = pa.RecordBatch.from_pydict({
        "profile": [f"p{i}" for i in range(n)], "exported_at": [T0] * n, "host": [None] * n,
        "content": [DOC.encode("latin-1") if i % 7 else b"<cut" for i in range(n)]})
    read = []
    found = P._parse_batches(iter([docs]))
    for part in found:
        assert part.num_rows < 20 + 9
        read += part.to_pylist()
    assert [r["profile"] for r in read if not r["ok"]] == [f"p{i}" for i in range(0, n, 7)]
    whole = [r for r in read if r["profile"] == "p39"]
    assert [r["name"] for r in whole if r["fqdd"] == "iDRAC.Embedded.1"] == [
        "Users.3#UserName", "VNCServer.1#Enable", "ServerInfo.1#Location", "Empty"]
