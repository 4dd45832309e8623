"""Group paths, integrity rules and bulk catalog changes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rackline.operators import catalog as C
from rackline.plans import catalog as plans
from rackline.plans import catalog_sql
from rackline.sources.tables import SchemaMismatch, read_table
from tests.conftest import rows


def test_paths_orphans_and_cycles(spark):
    groups = spark.createDataFrame(
        [(1, None, "Projects"), (2, 1, "acme"), (3, 2, "Resources"), (4, 3, "rack-1"),
         (5, 4, "deep"), (6, 99, "orphan"), (7, 6, "under-orphan"), (8, 9, "c1"), (9, 8, "c2"),
         (10, 8, "into-cycle")],
        "group_id long, parent_id long, name string")
    got = {r[0]: r[1:] for r in rows(C.resolve_group_paths(groups))}
    assert got[1] == (["Projects"], 0, None, "ok")
    assert got[5] == (["Projects", "acme", "Resources", "rack-1", "deep"], 4, 2, "ok")
    assert got[2][2] == 2
    assert got[6][-1] == "orphan" and got[7][-1] == "orphan"
    assert got[8][-1] == "cycle" and got[9][-1] == "cycle" and got[10][-1] == "cycle"
    assert got[6][:3] == (None, None, None)


def test_long_chain_needs_no_depth_limit(spark):
    n = 300
    groups = spark.createDataFrame([(1, None, "root")] + [(i, i - 1, f"g{i}") for i in range(2, n + 1)],
                                   "group_id long, parent_id long, name string")
    deepest = C.resolve_group_paths(groups).filter(F.col("group_id") == n).collect()[0]
    assert deepest["depth"] == n - 1 and deepest["status"] == "ok" and deepest["project_id"] == 2


CATALOG_QUERIES = ["validate_project_names", "free_slots", "allocate_slots", "assign_ids",
                   "project_slots", "default_slot_settings", "default_project", "slots_by_address",
                   "slot_pool_utilization", "extract_slot_setting", "decode_slot_settings",
                   "encode_slot_settings", "check_constraints", "load_catalog", "build_toolboxes"]


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "../odd"])
@pytest.mark.parametrize("name", CATALOG_QUERIES)
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.normpath(os.path.join(data_dir, scale))
    if not os.path.isdir(root):
        root = os.path.normpath(os.path.join(data_dir, scale.replace("../", "")))
    got = getattr(plans, name)(spark, root)
    sql = getattr(catalog_sql, name.upper() + "_SQL")
    rel = _duck(root).execute(sql)
    assert [d[0] for d in rel.description] == got.columns
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert rows(got) == expected


def test_strict_read_rejects_drift(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.createDataFrame([(1, "x")], "slot_id int, ip string").write.parquet(f"{folder}/slots.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "slots", strict=True)
