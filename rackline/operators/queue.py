"""Work off a queue of project requests in order, creations and removals together.

Which slot a creation gets depends on all requests before it, as removed projects give theirs
back. The order is therefore followed request by request, but over as little as that takes: a
bounded stretch of the queue, the projects that it names, and as many of the lowest free slots as
it has creations. Spark finds these, and makes the rows that follow from the decisions.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rackline.functions.text import name_code, name_key, strip_space
from rackline.operators.catalog import resolve_group_paths
from rackline.operators.changes import (drop_groups, merge_rows, plan_projects, project_rows,
                                        write_version)
from rackline.operators.numbering import dense_number
from rackline.operators.slots import free_slots, project_groups
from rackline.sources.versions import CatalogStore

#: Requests that are decided together.
REQUESTS_AT_ONCE = 50_000
DECISIONS = ("request_id long, op string, code int, slot_id long, name string, key string, "
             "lasting boolean")


def decide(requests: list[Row], projects: dict[str, list[Row]],
           free: list[int]) -> tuple[list[tuple], set[int]]:
    """Decisions on ``requests`` in their order, and the ids of existing projects to remove.

    ``projects`` has the existing projects (project_id, slots, usable) by name key, ``free`` the
    lowest free slots. A decision says whether the project it creates outlasts the queue.
    """
    free = sorted(free)
    created: dict[str, int] = {}        # name key to the decision that made the project
    removed: set[int] = set()
    decisions: list[list] = []
    for r in requests:
        old, new = projects.get(r.key, []), created.get(r.key)
        code, slot = 0, None
        if r.op == "create":
            if r.invalid:
                code = 3
            elif old or new is not None or not free:
                code = 2
            else:
                slot = heapq.heappop(free)
                created[r.key] = len(decisions)
        elif not old and new is None:
            code = 2
        elif r.reachable or r.aborted:
            code = 3 if r.reachable else 4
        else:
            freed = [s for p in old for s in p.slots]
            usable = [s for p in old for s in p.usable]
            if new is not None:
                freed.append(decisions[new][3])
                usable.append(decisions[new][3])
                decisions[new][6] = False
                del created[r.key]
            removed.update(p.project_id for p in old)
            projects.pop(r.key, None)
            slot = min(freed, default=None)
            for s in usable:
                heapq.heappush(free, s)
        decisions.append([r.request_id, r.op, code, slot, r.name, r.key,
                          r.op == "create" and code == 0])
    return [tuple(d) for d in decisions], removed


def _named_projects(catalog: dict[str, DataFrame], paths: DataFrame,
                    keys: DataFrame) -> dict[str, list[Row]]:
    """Existing projects named by ``keys``, with all slots they hold and those that can be reused."""
    key = name_key(strip_space(F.col("name")))
    found = (project_groups(catalog["conn_groups"])
             .select(F.col("group_id").alias("project_id"), key.alias("key"))
             .join(keys, "key", "left_semi"))
    usable = catalog["slots"].filter("NOT ignored").select("slot_id", F.lit(True).alias("usable"))
    held = (paths.filter("status = 'ok'").select("group_id", "project_id")
            .join(found.select("project_id"), "project_id", "left_semi")
            .join(catalog["instances"].select("group_id", "slot_id"), "group_id")
            .join(usable, "slot_id", "left")
            .groupBy("project_id").agg(
                F.collect_list("slot_id").alias("slots"),
                F.collect_list(F.when(F.col("usable"), F.col("slot_id"))).alias("usable")))
    none = F.array().cast("array<long>")
    projects = defaultdict(list)
    for row in found.join(held, "project_id", "left").select(
            "project_id", "key", F.coalesce("slots", none).alias("slots"),
            F.coalesce("usable", none).alias("usable")).collect():
        projects[row.key].append(row)
    return projects


def work_stretch(catalog: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Decide a bounded stretch of the queue and write the catalog that it leaves to ``out_dir``.

    ``requests`` has request_id, submitted_at, op, name, reachable and aborted. Returns
    request_id, op, code and slot_id of each. What was created and removed again within the
    stretch leaves no rows in the catalog.
    """
    spark = requests.sparkSession
    trimmed = strip_space(F.col("name"))
    queue = requests.select(
        "request_id", "submitted_at", "op", trimmed.alias("name"), name_key(trimmed).alias("key"),
        (name_code(trimmed) != 0).alias("invalid"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("reachable", "aborted")])
    ordered = sorted(queue.collect(), key=lambda r: (r.submitted_at, r.request_id))
    paths = resolve_group_paths(catalog["conn_groups"])
    creations = sum(r.op == "create" for r in ordered)
    free = free_slots(catalog["slots"], catalog["instances"]).select("slot_id").distinct()
    decisions, removed = decide(
        ordered, _named_projects(catalog, paths, queue.select("key").distinct()),
        [r.slot_id for r in free.orderBy("slot_id").limit(creations).collect()])

    made = spark.createDataFrame(decisions, DECISIONS)
    gone = spark.createDataFrame([(i,) for i in removed], "project_id long")
    doomed = (paths.filter("status = 'ok'").join(gone, "project_id", "left_semi")
              .select("group_id").checkpoint())
    left = drop_groups(catalog, doomed)
    freed = catalog["instances"].join(doomed, "group_id", "left_semi").select("slot_id")
    left["default_slot"] = catalog["default_slot"].join(freed, "slot_id", "left_anti")

    address = catalog["slots"].groupBy("slot_id").agg(F.min("ip").alias("ip"))
    # New ids lie above those of removed groups too, so an id never changes its meaning.
    plan = plan_projects(made.filter("lasting").join(address, "slot_id"), catalog["conn_groups"],
                         catalog["connections"]).checkpoint()
    write_version(merge_rows(left, project_rows(plan, catalog["conn_groups"])), out_dir)
    return made.select("request_id", "op", "code", "slot_id")


def work_request_queue(store: CatalogStore, requests: DataFrame) -> DataFrame:
    """Work off all create and remove requests on the current catalog of ``store``.

    Requests run one after another in (submitted_at, request_id) order, each on the catalog that
    the ones before it left. Returns request_id, op, code and slot_id: 0 done, 2 name taken, no
    slot free or nothing to remove, 3 invalid name or still reachable, 4 aborted. Each stretch of
    the queue is published as a version of its own, with all changes of its requests or none. If
    the catalog was changed meanwhile, the stretch is decided anew.
    """
    queued = dense_number(requests.filter(F.col("op").isin("create", "remove")),
                          ["submitted_at", "request_id"], "_place").checkpoint()
    last = queued.agg(F.coalesce(F.max("_place"), F.lit(0))).first()[0]
    reports = [queued.limit(0).select("request_id", "op", F.lit(0).alias("code"),
                                      F.lit(None).cast("long").alias("slot_id"))]
    for start in range(1, last + 1, REQUESTS_AT_ONCE):
        stretch = queued.filter(F.col("_place").between(start, start + REQUESTS_AT_ONCE - 1))
        reports.append(store.change(
            lambda tables, out_dir, some=stretch: work_stretch(tables, some, out_dir)))
    return reduce(DataFrame.union, reports)
