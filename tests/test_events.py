"""Jobs, login bursts, sessions, controller state and VPN files over time."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from rackline.operators import jobs as J
from rackline.operators import network as N
from rackline.operators import sessions as S
from rackline.sources.tables import Tables
from tests.conftest import rows

T0 = dt.datetime(2026, 1, 10, 12, 0, 0)
JOB_SCHEMA = ("event_id long, host string, job_id string, ts timestamp, phase string, "
              "direction string, output string")
AUTH_SCHEMA = "event_id long, gateway string, source_ip string, ts timestamp, user_name string, failed boolean"


def submit(i, host, jid, sec, direction="export"):
    return (i, host, None, T0 + dt.timedelta(seconds=sec), "submit", direction,
            f'RAC977: job initiated.\nUse the "racadm jobqueue view -i {jid}" command.')


def poll(i, host, jid, sec, code, direction="export"):
    return (i, host, jid, T0 + dt.timedelta(seconds=sec), "poll", direction,
            f"[Job ID={jid}]\nStatus=Running\nMessage=[{code}: text]\n")


def test_job_outcomes(spark):
    ev = spark.createDataFrame([
        submit(1, "a", "JID_1", 0), poll(2, "a", "JID_1", 5, "SYS057"), poll(3, "a", "JID_1", 10, "sys043"),
        poll(3, "a", "JID_1", 10, "sys043"),
        submit(4, "b", "JID_2", 0), poll(5, "b", "JID_2", 5, "SYS057"),
        submit(6, "c", "JID_3", 0), poll(7, "c", "JID_3", 601, "SYS043"),
        submit(8, "d", "JID_4", 0, "import"), poll(9, "d", "JID_4", 600, "SYS053", "import"),
        (10, "e", None, T0, "submit", "export", "ERROR: RAC1234 cannot run"),
    ], JOB_SCHEMA)
    got = {r[0]: (r[2], r[3]) for r in rows(J.job_outcomes(ev))}
    assert got[1] == ("JID_1", "completed") and got[4] == ("JID_2", "timed_out")
    assert got[6] == ("JID_3", "timed_out") and got[8] == ("JID_4", "completed")
    assert got[10] == (None, "rejected")
    assert len(got) == 5


def auth(spark, items):
    """Made-up login events for the test: (gateway, source, minute, failed) items."""
    return spark.createDataFrame(
        [(i + 1, g, s, T0 + dt.timedelta(minutes=m), None, f) for i, (g, s, m, f) in enumerate(items)],
        AUTH_SCHEMA)


HOUR_US = 3600 * 1_000_000


def flag_times(failures):
    """The rule read out loud for one source: ascending failure times to flag times."""
    flags, counted, banned_until = [], [], None
    for t in failures:
        if banned_until is not None and t < banned_until:
            continue
        counted = [c for c in counted if c >= t - HOUR_US] + [t]
        if len(counted) >= 6:
            flags.append(t)
            counted, banned_until = [], t + 4 * HOUR_US
    return flags


def all_flags(events):
    """Flags of every source in a frame of login events."""
    df = events.drop_duplicates("event_id")
    df = df[df.failed & ~df.source_ip.str.startswith("127.")]
    df = df.assign(us=pd.to_datetime(df.ts, utc=True).astype("datetime64[us, UTC]").astype("int64"))
    df = df.sort_values("us")
    return {(g, s, t) for (g, s), grp in df.groupby(["gateway", "source_ip"])
            for t in flag_times(grp.us.tolist())}


def test_session_conflicts(spark):
    def t(s):
        return T0 + dt.timedelta(seconds=s)
    sessions = spark.createDataFrame([
        (1, "r", t(0), t(100), False), (2, "r", t(50), t(150), False),
        (3, "r", t(60), t(70), True), (4, "r", t(150), t(200), True),
        (5, "q", t(0), t(1000), True), (6, "q", t(999), t(5000), True)],
        "session_id long, resource_key string, started timestamp, ended timestamp, exclusive boolean")
    got = rows(S.session_conflicts(sessions, bucket_s=30))
    assert got == sorted([("r", 1, 3, 10_000_000), ("r", 2, 3, 10_000_000),
                          ("q", 5, 6, 1_000_000)], key=repr)


def test_long_and_short_sessions_equal_all_pairs(spark):
    rng = random.Random(6)
    sessions = []
    for i in range(250):
        start = rng.randint(0, 400 * 86400)
        length = rng.choice([0, 1, 59, 60, 600, 86_400, 40 * 86_400, 365 * 86_400])
        sessions.append((i, f"r{i % 2}", T0 + dt.timedelta(seconds=start),
                         T0 + dt.timedelta(seconds=start + length), rng.choice([True, False, None])))
    frame = spark.createDataFrame(sessions + sessions[:9], "session_id long, resource_key string, "
                                  "started timestamp, ended timestamp, exclusive boolean")
    want = []
    for a in sessions:
        for b in sessions:
            overlap = (min(a[3], b[3]) - max(a[2], b[2])) // dt.timedelta(microseconds=1)
            if a[0] < b[0] and a[1] == b[1] and overlap > 0 and (a[4] or b[4]):
                want.append((a[1], a[0], b[0], overlap))
    for bucket_s in (60, 7):
        assert rows(S.session_conflicts(frame, bucket_s)) == sorted(want, key=repr)
    year = spark.range(1).select(F.lit(12_345).cast("long").alias("first"),
                                 F.lit(12_345 + 525_600).cast("long").alias("last"))
    assert S.with_cells(year).count() < 100


def test_readings_at_one_time_count_once(spark):
    """On, off and on again at one time is one start, and on and off again is none."""
    states = spark.createDataFrame(
        [("h", T0, i, v, "Enabled") for i, v in enumerate(["Enabled", "Disabled", "Enabled"])]
        + [("k", T0, i, v, "Enabled") for i, v in enumerate(["Enabled", "Disabled"])],
        "host string, ts timestamp, capture_id long, vnc string, lc string")
    assert rows(S.unsafe_state_intervals(states)) == [("h", T0, None)]


def test_unsafe_intervals(spark):
    states = spark.createDataFrame([
        ("h", T0, 1, "Enabled", None), ("h", T0 + dt.timedelta(minutes=1), 2, None, "Enabled"),
        ("h", T0 + dt.timedelta(minutes=2), 3, None, None),
        ("h", T0 + dt.timedelta(minutes=3), 4, "Disabled", None),
        ("h", T0 + dt.timedelta(minutes=4), 5, "Enabled", None)],
        "host string, ts timestamp, capture_id long, vnc string, lc string")
    got = rows(S.unsafe_state_intervals(states))
    assert got == [("h", T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=3)),
                   ("h", T0 + dt.timedelta(minutes=4), None)]


def test_vpn_history_as_of_and_peers(spark):
    wg = "[Interface]\nAddress = 192.168.213.1/24\n\n[Peer]\nAllowedIPs = 192.168.213.5/32\n\n" \
         "#[Peer]\n#AllowedIPs = 192.168.213.9/32\n\n[Peer]\nAllowedIPs = 192.168.213.5/32\n\n" \
         "[Peer]\nAllowedIPs = 10.1.1.1/32\n\n[Peer]\nAllowedIPs = 192.168.213.1/32\n"
    versions = spark.createDataFrame([
        (1, "p", "wg0.conf", T0, "x"), (2, "p", "wg0.conf", T0 + dt.timedelta(hours=1), "x"),
        (3, "p", "wg0.conf", T0 + dt.timedelta(hours=2), wg)],
        "version_id long, project string, file string, ts timestamp, content string")
    hist = N.vpn_config_history(versions)
    assert rows(hist, "version_id", "changed") == [(1, True), (2, False), (3, True)]
    probes = spark.createDataFrame([(10, "p", "wg0.conf", T0 + dt.timedelta(hours=1)),
                                    (11, "p", "wg0.conf", T0 - dt.timedelta(hours=1))],
                                   "probe_id long, project string, file string, ts timestamp")
    assert rows(N.config_as_of(hist, probes), "probe_id", "version_id") == [(10, 2), (11, None)]
    peers = rows(N.audit_vpn_peers(versions), "peer_no", "ip", "problem")
    assert peers == sorted([(1, "192.168.213.5", "repeated"), (2, "192.168.213.5", "repeated"),
                            (3, "10.1.1.1", "outside"), (4, "192.168.213.1", "server")], key=repr)


def test_address_pools(spark):
    addrs = spark.createDataFrame([("p", f"192.168.212.{o}") for o in (19, 20, 120, 121, 130, 1, 2, 9)]
                                  + [("p", "192.168.213.77")], "project string, ip string")
    got = dict(rows(N.classify_addresses(addrs), "ip", "pool"))
    assert got["192.168.212.19"] is None and got["192.168.212.20"] == "dhcp"
    assert got["192.168.212.120"] == "dhcp" and got["192.168.212.121"] is None
    assert got["192.168.212.130"] == "static" and got["192.168.212.1"] == "gateway"
    assert got["192.168.212.2"] == "pptp_server" and got["192.168.212.9"] == "pptp_client"
    assert got["192.168.213.77"] == "wireguard"


def test_own_and_shared_pools(spark):
    addresses = spark.createDataFrame([(p, f"10.0.0.{o}") for p in ("a", "b") for o in (5, 15, 25, 99)]
                                      + [("a", "192.168.213.7"), (None, "10.0.0.5"), ("a", None)],
                                      "project string, ip string")
    pools = spark.createDataFrame([
        ("a", "wide", "10.0.0.0", "10.0.0.50"), ("a", "narrow", "10.0.0.10", "10.0.0.20"),
        (None, "all", "10.0.0.0", "10.0.0.30"), (None, "inner", "10.0.0.5", "10.0.0.6")],
        "project string, pool string, first_ip string, last_ip string")
    got = {r[:2]: r[2] for r in map(tuple, N.classify_addresses(addresses, pools).collect())}
    assert got == {
        ("a", "10.0.0.5"): "wide", ("a", "10.0.0.15"): "narrow", ("a", "10.0.0.25"): "wide",
        ("a", "10.0.0.99"): None, ("b", "10.0.0.5"): "inner", ("b", "10.0.0.15"): "all",
        ("b", "10.0.0.25"): "all", ("b", "10.0.0.99"): None, ("a", "192.168.213.7"): "wireguard",
        (None, "10.0.0.5"): "inner", ("a", None): None}
    none = N.classify_addresses(addresses, pools.limit(0))
    assert rows(none) == rows(N.classify_addresses(addresses))


EVENT_QUERIES = ["job_outcomes", "top_failing_sources", "vpn_config_history"]


def _duck_rows(root, sql):
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    rel = con.execute(sql)
    norm = [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                  if isinstance(v, dt.datetime) and v.tzinfo else v for v in r)
            for r in rel.fetchall()]
    return [d[0] for d in rel.description], sorted(norm, key=repr)


def test_unsafe_intervals_equal_replay(spark, sf001):
    """Intervals equal a reading-by-reading replay of each host's switches, for buckets
    much smaller than the gaps between readings and for the default bucket."""
    states = S.setting_states(Tables(spark, sf001).captures)
    frame = states.toPandas()
    expected = []
    for host, grp in frame.groupby("host"):
        vnc = lc = None
        start = None
        for r in grp.sort_values(["ts", "capture_id"]).itertuples(index=False):
            if r.vnc is None and r.lc is None:
                continue
            vnc = r.vnc if r.vnc is not None else vnc
            lc = r.lc if r.lc is not None else lc
            both = vnc == "Enabled" and lc == "Enabled"
            if both and start is None:
                start = r.ts
            elif not both and start is not None:
                expected.append((host, start.to_pydatetime(), r.ts.to_pydatetime()))
                start = None
        if start is not None:
            expected.append((host, start.to_pydatetime(), None))
    expected = sorted(expected, key=repr)
    assert expected
    for bucket_us in (3600 * 1_000_000, None):
        got = (S.unsafe_state_intervals(states) if bucket_us is None
               else S.unsafe_state_intervals(states, bucket_us))
        assert rows(got) == expected
