"""Slot validation, allocation, numbering and settings strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rackline.operators import slots as O
from tests.conftest import rows

T0 = dt.datetime(2026, 1, 1)


def requests_df(spark, names):
    data = [(i + 1, "create", n, T0 + dt.timedelta(minutes=i), None, None)
            for i, n in enumerate(names)]
    return spark.createDataFrame(
        data, "request_id long, op string, name string, submitted_at timestamp, "
              "reachable boolean, aborted boolean")


def catalog(spark, n_slots=4, used=(1,), ignored=(2,)):
    slots = spark.createDataFrame(
        [(i, f"198.51.100.{i}", i in ignored, f'PAGW_HOST="h{i}" ') for i in range(1, n_slots + 1)],
        "slot_id long, ip string, ignored boolean, environment string")
    groups = spark.createDataFrame([(1, None, "Projects"), (2, 1, "Existing")],
                                   "group_id long, parent_id long, name string")
    instances = spark.createDataFrame([(u, 2) for u in used], "slot_id long, group_id long")
    return slots, groups, instances


def test_name_rules(spark):
    valid = ["Acme-X", "a", "a--b", "  Acme  "]
    invalid = ["", "-a", "a-", "a.b", "a b", "a_b", "x\ty", "quote\"d", "back\\slash", "café", None]
    out = O.validate_project_names(requests_df(spark, valid + invalid))
    codes = dict(rows(out, "request_id", "code"))
    assert [codes[i + 1] for i in range(len(valid))] == [0] * len(valid)
    assert [codes[i + 1] for i in range(len(valid), len(valid) + len(invalid))] == [3] * len(invalid)
    names = dict(rows(out, "request_id", "name"))
    assert names[4] == "Acme"


def test_allocation_example(spark):
    slots, groups, instances = catalog(spark)
    out = O.allocate_slots(requests_df(spark, ["a", "-x", "a", "b", "c"]), slots, instances, groups)
    got = rows(out, "request_id", "slot_id", "code")
    assert got == [(1, 3, 0), (2, None, 3), (3, None, 2), (4, 4, 0), (5, None, 2)]


def test_allocation_is_case_insensitive_and_skips_existing(spark):
    slots, groups, instances = catalog(spark, n_slots=10, used=(), ignored=())
    out = O.allocate_slots(requests_df(spark, ["EXISTING", "New", "new", "Other"]),
                           slots, instances, groups)
    got = rows(out, "request_id", "slot_id", "code")
    assert got == [(1, None, 2), (2, 1, 0), (3, None, 2), (4, 2, 0)]


def test_batch_equals_one_at_a_time(spark):
    """Allocating a batch at once gives what allocating request by request gives."""
    names = ["p1", "P1", "p2", "bad name", "p3", "p2", "p4"]
    slots, groups, instances = catalog(spark, n_slots=8, used=(1, 5), ignored=(2,))
    batch = dict(rows(O.allocate_slots(requests_df(spark, names), slots, instances, groups),
                      "request_id", "slot_id"))
    used, taken = {1, 5}, {}
    existing = {"existing"}
    for i, name in enumerate(names, start=1):
        ok = name.replace("-", "").isalnum() and " " not in name
        if not ok or name.lower() in existing:
            taken[i] = None
            continue
        free = sorted({1, 3, 4, 6, 7, 8} - used)
        taken[i] = free[0] if free else None
        if free:
            used.add(free[0])
        existing.add(name.lower())
    assert batch == taken


def test_settings_decode_and_extract(spark):
    # Made-up settings, key text and password for the test.
    env = 'PAGW_A="1" PAGW_KEY="-----BEGIN\nsecret-ref-1\n-----END\n" PAGW_A="2" PAGW_A2="x" '
    slots = spark.createDataFrame([(1, "10.0.0.1", False, env),
                                   (2, "10.0.0.2", False, 'PAGW_PASSWORD="secret-ref-p" PAGW_B="b" ')],
                                  "slot_id long, ip string, ignored boolean, environment string")
    decoded = dict(((s, k), (v, f)) for s, k, v, f in rows(O.decode_slot_settings(slots)))
    assert decoded[(1, "PAGW_A")] == ("2", False)
    assert decoded[(1, "PAGW_KEY")][0] == "-----BEGIN\nsecret-ref-1\n-----END\n"
    assert decoded[(1, "PAGW_ADDRESS")] == ("10.0.0.1", False)
    assert (2, "PAGW_PASSWORD") not in decoded and decoded[(2, "PAGW_B")] == ("b", True)
    first = dict(rows(O.extract_slot_setting(slots, "PAGW_A")))
    assert first == {1: "1", 2: None}


def test_encode_then_decode_round_trips(spark, sf001):
    from rackline.sources.tables import Tables
    slots = Tables(spark, sf001).slots
    decoded = O.decode_slot_settings(slots).filter(~F.col("flagged"))
    encoded = O.encode_slot_settings(decoded)
    again = O.decode_slot_settings(
        encoded.join(slots.select("slot_id", "ip", "ignored"), "slot_id"))
    keep = F.col("key").startswith("PAGW_") & (F.col("key") != "PAGW_ADDRESS")
    assert rows(decoded.filter(keep).select("slot_id", "key", "value")) == \
        rows(again.filter(keep).select("slot_id", "key", "value"))


def test_expand_ranges_example(spark):
    first = 198 * 2**24 + 51 * 2**16 + 100 * 2**8
    blocks = spark.createDataFrame(
        [(1, first + 10, first + 110, 13), (2, first + 200, first + 202, None)],
        "block_no int, first_ip long, last_ip long, first_vlan int")
    out = O.expand_slot_ranges(blocks)
    got = sorted(rows(out, "slot_id", "ip", "mgmt_vlan"))
    assert len(got) == 104
    assert got[0] == (1, "198.51.100.10", 13) and got[100] == (101, "198.51.100.110", 113)
    assert got[101] == (102, "198.51.100.200", 114)


def test_inherit_block_settings(spark):
    blocks = spark.createDataFrame([(1,), (2,), (3,), (4,)], "block_no int")
    settings = spark.createDataFrame(
        [(1, "A", "a1", False), (1, "B", "b1", False), (3, "A", "a3", False), (3, "B", None, True)],
        "block_no int, key string, value string, unset boolean")
    got = rows(O.inherit_block_settings(settings, blocks))
    assert got == sorted([(1, "A", "a1"), (1, "B", "b1"), (2, "A", "a1"), (2, "B", "b1"),
                          (3, "A", "a3"), (4, "A", "a3")], key=repr)
