"""Scanned MACs meet resource labels per project, equal to a pairwise Python match."""

from __future__ import annotations

import re

from rackline.operators.network import match_arp
from tests.conftest import rows

# Made-up resource labels and scan sightings for the test.
LABELS = [
    ("alpha", "r640-01", "Mgmt AA:BB:CC:00:00:01, NIC1: aa-bb-cc-00-00-02"),
    ("alpha", "r640-02", "Mgmt: AA:BB:CC:00:00:03 spare port"),
    ("beta", "r640-01", "Mgmt AA:BB:CC:00:00:01"),  # same MAC text as alpha, other project
    ("beta", "r740-09", "no ports written"),
    ("beta", "dup", "iDRAC AA:BB:CC:00:00:09"),
    ("beta", "dup-2", "iDRAC AA:BB:CC:00:00:09"),  # one MAC named by two resources
    ("gamma", "empty", None),
]
OBS = [
    ("alpha", "192.168.212.20", "aa:bb:cc:00:00:01"),
    ("alpha", "192.168.212.20", "aa:bb:cc:00:00:01"),  # repeated sighting
    ("alpha", "192.168.212.21", "AA:BB:CC:00:00:02"),
    ("alpha", "192.168.212.22", "AA-BB-CC-00-00-03"),
    ("alpha", "192.168.212.23", "DE:AD:00:00:00:01"),  # unknown device
    ("beta", "192.168.212.20", "AA:BB:CC:00:00:01"),
    ("beta", "192.168.212.30", "AA:BB:CC:00:00:09"),
    ("gamma", "192.168.212.40", "AA:BB:CC:00:00:03"),  # labelled only in alpha
]
PORT = re.compile(r"([A-Za-z][A-Za-z0-9_-]*):?\s+((?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2})")


def _norm(mac: str) -> str:
    return mac.upper().replace("-", ":")


def _brute():
    out = []
    for project, ip, mac in sorted(set(OBS)):
        hits = [(res, m.group(1)) for p, res, text in LABELS if p == project and text
                for m in PORT.finditer(text) if _norm(m.group(2)) == _norm(mac)]
        out += [(project, ip, mac, r, role) for r, role in hits] or [(project, ip, mac, None, None)]
    return sorted(out, key=repr)


def test_match_arp_equals_pairwise_match(spark):
    obs = spark.createDataFrame(OBS, "project string, ip string, mac string")
    labels = spark.createDataFrame(LABELS, "project string, resource string, label string")
    got = match_arp(obs, labels)
    assert got.columns == ["project", "ip", "mac", "resource", "port_role"]
    want = _brute()
    assert rows(got) == want
    assert ("gamma", "192.168.212.40", "AA:BB:CC:00:00:03", None, None) in want
    assert sum(1 for r in want if r[2] == "AA:BB:CC:00:00:09") == 2
