"""Archives of raw outputs, followed as a stream with stops and late arrivals.

Hosts and outputs are made up for the test.
"""

from __future__ import annotations

import os
import random
import time

from pyspark.sql import functions as F

from rackline.session import work_dir
from rackline.streaming.device_files import follow_outputs, newest_outputs, pack_outputs
from tests.conftest import rows

COLUMNS = ("capture_id", "host", "vm_id", "storage", "kind", "us", "output")


def deliver(folder, name, captures):
    """Write an archive under another name first, as a collector does."""
    draft = os.path.join(folder, f"{name}.part")
    with open(draft, "wb") as file:
        pack_outputs(file, ((dict(zip([*COLUMNS[:5], "ts_us"], c)), c[6].encode())
                            for c in captures))
    os.rename(draft, os.path.join(folder, f"{name}.tar"))


def found(spark, out_dir):
    return rows(newest_outputs(spark, out_dir).withColumn("us", F.unix_micros("ts")), *COLUMNS)


def test_newest_outputs_whatever_the_order_and_the_runs(spark):
    rng = random.Random(1)
    captures = [
        (i, rng.choice(["pve,1", "a~b%2F+é", "h"]), rng.choice([None, 7]), rng.choice([None, "", "x/y"]),
         "vm_list", 1_767_600_000_000_000 + rng.randint(0, 9), rng.choice(["", "a\r\n\r\n", f"é{i}"]))
        for i in range(90)]
    want = {}
    for c in captures:
        held = want.get(c[1:5])
        if held is None or (c[5], c[0]) > (held[5], held[0]):
            want[c[1:5]] = c
    work = work_dir(spark, "test-device-files").removeprefix("file:")
    folder, out_dir = f"{work}/in", f"{work}/out"
    os.makedirs(folder)
    rng.shuffle(captures)
    first, later, last = captures[:20], captures[20:40], captures[40:]
    deliver(folder, "one", first)
    deliver(folder, "none", [])
    with open(f"{folder}/notes.txt", "w") as file:
        file.write("not an archive")
    follow_outputs(spark, folder, out_dir, keep_running=False).awaitTermination()

    # A query that keeps running takes up what arrives while it does.
    query = follow_outputs(spark, folder, out_dir)
    try:
        for i, c in enumerate(later):
            deliver(folder, f"later-{i}", [c])
        deadline = time.time() + 60
        while time.time() < deadline and sum(p["numInputRows"] for p in query.recentProgress) < len(later):
            time.sleep(0.5)
        assert query.isActive
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(later)   # none read again
    finally:
        query.stop()
    deliver(folder, "last", last)
    follow_outputs(spark, folder, out_dir, keep_running=False).awaitTermination()
    assert found(spark, out_dir) == sorted(want.values(), key=repr)
