"""When projects were last used, to find those that hold an address for nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.operators.auth import LOOPBACK_PREFIX
from rackline.operators.inventory import GATEWAY_PREFIX
from rackline.operators.vm_entries import vm_entries

DAY_US = 86_400 * 1_000_000


def project_last_use(project_slots: DataFrame, logins: DataFrame, versions: DataFrame,
                     groups: DataFrame, paths: DataFrame, vms: DataFrame) -> DataFrame:
    """Each project's last login and VPN edit, its running VMs, and full days without use.

    A login counts if it succeeded and came from outside the gateway. An edit counts if it changed
    the file; the first version of a file is made by machine. Both are reduced to one row per
    project before they are joined. Days are counted up to the newest login event of all.
    """
    last_login = (logins.filter(~F.col("failed") & ~F.col("source_ip").startswith(LOOPBACK_PREFIX))
                  .groupBy("gateway").agg(F.max("ts").alias("last_login")))
    order = Window.partitionBy("project", "file").orderBy("ts", "version_id")
    last_edit = (versions.select("project", "ts", F.lag("content").over(order).alias("before"),
                                 "content")
                 .filter("before <> content")
                 .groupBy("project").agg(F.max("ts").alias("last_edit")))
    running = (vm_entries(groups).join(paths.select("group_id", "project_id"), "group_id")
               .join(vms.filter("status = 'running'").select("host", "vm_id"), ["host", "vm_id"])
               .select(F.col("project_id").alias("group_id"), "host", "vm_id").distinct()
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("running_vms")))
    newest = logins.agg(F.max("ts").alias("newest"))
    # The later of the two, and NULL only if both are.
    idle_us = F.unix_micros("newest") - F.unix_micros(F.greatest("last_login", "last_edit"))
    return (project_slots.select("group_id", "project", "ip",
                                 F.concat(F.lit(GATEWAY_PREFIX), "project").alias("gateway"))
            .join(last_login, "gateway", "left").join(last_edit, "project", "left")
            .join(running, "group_id", "left").crossJoin(F.broadcast(newest))
            .select("group_id", "project", "ip", "last_login", "last_edit",
                    F.coalesce("running_vms", F.lit(0)).cast("long").alias("running_vms"),
                    F.when(idle_us < 0, 0).otherwise(F.floor(idle_us / DAY_US)).cast("long")
                    .alias("idle_days")))
