"""Device-SIM components against a union-find over the same pairs."""

from __future__ import annotations

from tacfreq.jobs.linkage import device_sim_components
from tacfreq.operators.components import connected_components
from tests.conftest import run_sql

PAIRS_SQL = """
SELECT DISTINCT imei_hash, imsi_hash FROM (
  SELECT imei_hash, imsi_hash FROM stage_gprs_call UNION ALL SELECT imei_hash, imsi_hash FROM stage_mo_call
  UNION ALL SELECT imei_hash, imsi_hash FROM stage_mt_call UNION ALL SELECT imei_hash, imsi_hash FROM stage_suppl_event
  UNION ALL SELECT decode(imei_hash), imsi_hash FROM call_history)
WHERE imei_hash IS NOT NULL AND imsi_hash IS NOT NULL
"""


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _expected(pairs):
    roots = _union_find([(("0", d), ("1", s)) for d, s in pairs])
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    out = {}
    for root, nodes in members.items():
        devices = sorted(n[1].encode() for n in nodes if n[0] == "0")
        sims = sum(1 for n in nodes if n[0] == "1")
        for n in nodes:
            if n[0] == "0":
                out[n[1]] = (devices[0].decode(), len(devices), sims)
    return out


def test_components_match_union_find(spark, sf001):
    _, pairs = run_sql(sf001, PAIRS_SQL)
    got = {r.imei_hash: (r.component_id, r.devices, r.sims) for r in device_sim_components(spark, sf001).collect()}
    assert got == _expected(pairs)


def test_long_chain_and_hub(spark):
    # a chain of 40 nodes and a hub joined to 30 leaves, labels made up for the test
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    hub = [("h000", f"h{i:03d}") for i in range(1, 31)]
    edges = spark.createDataFrame(chain + hub + [("x1", "x1")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(41))
    assert all(got[f"h{i:03d}"] == "h000" for i in range(31))
    assert "x1" not in got
