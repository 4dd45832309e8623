"""Gateway VPN files: version history, as-of lookups, peer audits and address pools.

Each project gateway keeps a WireGuard file (``wg0.conf``) and a PPTP
secrets file (``chap-secrets``); every saved edit is one version row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackline.functions.ipv4 import last_octet, prefix24
from rackline.operators.numbering import dense_number

WIREGUARD_FILE = "wg0.conf"
CHAP_FILE = "chap-secrets"
TUNNEL_PREFIX = "192.168.213"
SERVER_ADDRESS = "192.168.213.1"
LAN_PREFIX = "192.168.212"
# Default address pools of the gateway LAN (last octet ranges, inclusive).
LAN_POOLS = (("gateway", 1, 1), ("pptp_server", 2, 2), ("pptp_client", 3, 9),
             ("dhcp", 20, 120), ("static", 130, 230))


def _lines(content: str = "content") -> F.Column:
    return F.split(F.regexp_replace(F.col(content), r"\r?\n\z", ""), r"\r?\n")


def vpn_config_history(versions: DataFrame) -> DataFrame:
    """Validity interval of each saved version; edits that change nothing are marked.

    Versions of one file are ordered by (ts, version_id); the window holds
    one file's history.
    """
    w = Window.partitionBy("project", "file").orderBy("ts", "version_id")
    prev = F.lag("content").over(w)
    return versions.select(
        "version_id", "project", "file", F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"),
        (prev.isNull() | (prev != F.col("content"))).alias("changed"))


def config_as_of(history: DataFrame, probes: DataFrame) -> DataFrame:
    """The version of a gateway file in force at each probe time (as-of join).

    Probes (probe_id, project, file, ts) and versions are merged into one
    ordered stream per file; ``last(ignorenulls)`` carries the latest
    version forward, and a version at the same instant as a probe sorts
    first so it counts.
    """
    v = history.select("project", "file", F.col("valid_from").alias("ts"),
                       F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("probe_id"),
                       F.struct("version_id", "valid_from", "valid_to", "changed").alias("_v"))
    p = probes.select("project", "file", "ts", F.lit(1).alias("_kind"), "probe_id",
                      F.lit(None).cast(v.schema["_v"].dataType).alias("_v"))
    w = (Window.partitionBy("project", "file").orderBy("ts", "_kind", "_v.version_id", "probe_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = v.unionByName(p).withColumn("_in_force", F.last("_v", ignorenulls=True).over(w))
    return merged.filter(F.col("_kind") == 1).select(
        "probe_id", F.col("_in_force.version_id").alias("version_id"),
        F.col("_in_force.valid_from").alias("valid_from"),
        F.col("_in_force.valid_to").alias("valid_to"),
        F.col("_in_force.changed").alias("changed"))


def latest_versions(versions: DataFrame, file: str) -> DataFrame:
    """Each project's latest version of ``file`` (greatest ts, then version_id)."""
    return (versions.filter(F.col("file") == file).groupBy("project")
            .agg(F.max_by("content", F.struct("ts", "version_id")).alias("content")))


# Text of a section up to the next line that starts with a bracket; line ends are \n only.
_SECTION_START = r"(?md)^(?=[^\S\n]*\[)"
_PEER_HEADER = r"(?d)\A\s*\[Peer\]\s*?(\n|\z)"
_ALLOWED_IPS = r"(?md)^[^\S\n]*AllowedIPs = ([^\n]*\S)"


def peer_list(content: F.Column) -> F.Column:
    """(peer_no, ip) of each uncommented ``[Peer]`` section with an AllowedIPs line.

    The file is read within its row, so whole histories can be checked without a shuffle.
    """
    sections = F.filter(F.split(content, _SECTION_START), lambda s: s.rlike(_PEER_HEADER))
    address = F.transform(sections, lambda s, i: F.struct(
        (i + 1).alias("peer_no"),
        F.trim(F.substring_index(F.regexp_extract(s, _ALLOWED_IPS, 1), "/", 1)).alias("ip"),
        s.rlike(_ALLOWED_IPS).alias("given")))
    return F.filter(address, lambda p: p["given"])


def peer_addresses(files: DataFrame) -> DataFrame:
    """(project, peer_no, ip) from the WireGuard file of each project."""
    return files.select("project", F.inline(peer_list(F.col("content")))).drop("given")


def outside_tunnel(ip: F.Column) -> F.Column:
    """Whether an address is no member of the tunnel subnet."""
    return ((prefix24(ip) != TUNNEL_PREFIX)
            | ~ip.rlike(r"\A\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"))


def audit_vpn_peers(versions: DataFrame) -> DataFrame:
    """Peers in each project's latest WireGuard file whose address repeats, lies
    outside the tunnel subnet, or takes the server address."""
    peers = peer_addresses(latest_versions(versions, WIREGUARD_FILE))
    repeats = peers.groupBy("project", "ip").agg(F.count(F.lit(1)).alias("_n"))
    marked = peers.join(repeats, ["project", "ip"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_n") > 1, F.lit("repeated")),
        F.when(outside_tunnel(F.col("ip")), F.lit("outside")),
        F.when(F.col("ip") == SERVER_ADDRESS, F.lit("server"))))
    return marked.select("project", "peer_no", "ip", F.explode(problems).alias("problem"))


def roll_back_vpn_files(versions: DataFrame, out_dir: str) -> DataFrame:
    """Restore each faulty WireGuard file from its newest version without faults.

    A version is faulty when :func:`audit_vpn_peers` would report a peer of it. The restored
    content becomes a new version one microsecond after the faulty one. The history with those
    versions added is written to ``out_dir``; ``restore_id`` is NULL where no version is sound.
    """
    spark = versions.sparkSession
    ips = F.transform(F.col("_peers"), lambda p: p["ip"])
    faulty = ((F.size(F.array_distinct(ips)) < F.size(ips))
              | F.exists(ips, lambda ip: outside_tunnel(ip) | (ip == SERVER_ADDRESS)))
    checked = (versions.filter(F.col("file") == WIREGUARD_FILE)
               .select("project", F.struct("ts", "version_id").alias("at"),
                       peer_list(F.col("content")).alias("_peers"))
               .select("project", "at", faulty.alias("faulty")))
    ends = (checked.groupBy("project")
            .agg(F.max(F.struct("at", "faulty")).alias("last"),
                 F.max(F.when(~F.col("faulty"), F.col("at"))).alias("sound"))
            .filter("last.faulty"))
    after = F.when(F.col("at") > F.col("sound"), 1)
    (checked.join(ends, "project")
     .groupBy("project", F.col("last.at").alias("last"), "sound")
     .agg(F.count(after).alias("n"))
     .select("project", F.col("last.version_id").alias("version_id"),
             F.col("sound.version_id").alias("restore_id"),
             F.when(F.col("sound").isNotNull(), F.col("n")).alias("undone"),
             F.col("last.ts").alias("ts"))
     .write.parquet(f"{out_dir}/_plan.parquet"))
    plan = spark.read.parquet(f"{out_dir}/_plan.parquet")
    top = versions.agg(F.max("version_id").alias("_max"))
    restored = (dense_number(plan.filter("restore_id IS NOT NULL").select("project", "restore_id",
                                                                         "ts"), ["project"], "_k")
                .join(versions.select(F.col("version_id").alias("restore_id"), "file", "content"),
                      "restore_id")
                .crossJoin(F.broadcast(top))
                .select((F.col("_max") + F.col("_k")).alias("version_id"), "project", "file",
                        F.timestamp_micros(F.unix_micros("ts") + 1).alias("ts"), "content"))
    versions.unionByName(restored).write.parquet(f"{out_dir}/vpn_versions.parquet")
    return plan.drop("ts")


def gateway_addresses(versions: DataFrame) -> DataFrame:
    """Every address named in any version of a gateway's VPN files, once per project."""
    wg = versions.filter(F.col("file") == WIREGUARD_FILE).select(
        "project", F.explode(_lines()).alias("_l"))
    wg_line = F.regexp_replace(F.col("_l"), r"\A\s+|\s+\z", "")
    wg_ips = wg.filter(wg_line.startswith("AllowedIPs = ")).select(
        "project", F.trim(F.substring_index(wg_line.substr(F.lit(14), F.length(wg_line)), "/", 1)).alias("ip"))
    chap = versions.filter(F.col("file") == CHAP_FILE).select(
        "project", F.explode(_lines()).alias("_l"))
    chap_ips = (chap.filter(~F.regexp_replace("_l", r"\A\s+", "").startswith("#")
                            & (F.trim("_l") != ""))
                .select("project", F.try_element_at(F.split("_l", "\t+"), F.lit(4)).alias("ip")))
    return (wg_ips.unionByName(chap_ips).filter(F.col("ip").isNotNull() & (F.col("ip") != ""))
            .distinct())


def classify_addresses(addresses: DataFrame, pools: DataFrame | None = None) -> DataFrame:
    """Pool of each address: the gateway LAN's fixed ranges, the WireGuard subnet, else NULL.

    ``pools`` (project, pool, first_ip, last_ip as text) defines further ones, for all projects
    where project is NULL. A project's own pools come first, then those for all, then the fixed
    ranges. Among pools that overlap the smallest wins, then the first by name. Each project's
    pools travel as one list, so every address is looked up once and none is lost.
    """
    octet = last_octet(F.col("ip"))
    default = F.lit(None).cast("string")
    in_lan = prefix24(F.col("ip")) == LAN_PREFIX
    for name, lo, hi in reversed(LAN_POOLS):
        default = F.when(in_lan & octet.between(lo, hi), F.lit(name)).otherwise(default)
    default = F.when(prefix24(F.col("ip")) == TUNNEL_PREFIX, F.lit("wireguard")).otherwise(default)
    out = addresses.select("project", "ip", default.alias("pool"))
    if pools is None:
        return out
    from rackline.functions.ipv4 import ip_to_long
    low, high = ip_to_long(F.col("first_ip")), ip_to_long(F.col("last_ip"))
    ranges = pools.select("project", F.struct(
        (high - low).alias("width"), F.col("pool").alias("name"), low.alias("low"),
        high.alias("high")).alias("range"))
    own = (ranges.filter("project IS NOT NULL").groupBy("project")
           .agg(F.array_sort(F.collect_set("range")).alias("own")))
    shared = ranges.filter("project IS NULL").agg(
        F.array_sort(F.collect_set("range")).alias("shared"))
    address = ip_to_long(F.col("ip"))

    def smallest(held: str) -> Column:
        """The first of the sorted ranges that holds the address."""
        return F.get(F.filter(held, lambda r: address.between(r["low"], r["high"])), F.lit(0))["name"]

    return (out.join(own, "project", "left").crossJoin(F.broadcast(shared))
            .select("project", "ip", F.coalesce(smallest("own"), smallest("shared"), "pool")
                    .alias("pool")))


def match_arp(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Match MAC addresses seen by gateway scans to ports named in resource labels.

    ``observations``: project, ip, mac. ``labels``: project, resource, label,
    where the label names ports as ``Role <MAC>`` or ``Role: <MAC>``. The
    key includes the project because all projects share one subnet. Unknown
    MACs are kept with NULL resource. Repeated sightings of one (project,
    ip, mac) collapse to one row before the join, map-side.
    """
    mac_re = r"([A-Za-z][A-Za-z0-9_-]*):?\s+((?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2})"
    ports = labels.select("project", "resource", F.explode(F.arrays_zip(
        F.regexp_extract_all("label", F.lit(mac_re), F.lit(1)).alias("role"),
        F.regexp_extract_all("label", F.lit(mac_re), F.lit(2)).alias("mac"))).alias("_p"))
    ports = ports.select("project", "resource", F.col("_p.role").alias("port_role"),
                         F.upper(F.translate(F.col("_p.mac"), "-", ":")).alias("_mac"))
    seen = (observations.select("project", "ip", "mac").distinct()
            .withColumn("_mac", F.upper(F.translate(F.col("mac"), "-", ":"))))
    return (seen.join(ports, ["project", "_mac"], "left")
            .select("project", "ip", "mac", "resource", "port_role"))
