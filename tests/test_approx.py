"""Approximate jobs held to their error bounds against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from tacfreq.jobs import approx, counts
from tests.conftest import run_sql


def _exact_frequencies(folder):
    _, rows = run_sql(folder, counts.TAC_FREQUENCY_SQL)
    return {(t, d, c): f for t, d, c, f in rows}


def test_distinct_estimates_within_bound(spark, sf001):
    exact = {k: v for k, v in _exact_frequencies(sf001).items() if k[2] is not None}
    got = {(r[0], r[1], r[2]): r[3] for r in approx.tac_frequency_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= max(2, 0.05 * value), key


def test_heavy_models_bounds(spark, sf001):
    _, rows = run_sql(sf001, counts.GROUP_COUNT_SQL)
    per_scope = defaultdict(int)
    for t, d, _, n in rows:
        per_scope[(t, d)] += n
    got = {(r[0], r[1], r[2]): r[3] for r in approx.heavy_tacs_approx(spark, sf001).collect()}
    for t, d, c, n in rows:
        if c is None:
            continue
        share = n / per_scope[(t, d)]
        if share >= 0.05:
            assert (t, d, c) in got
            assert abs(got[(t, d, c)] - n) <= 0.01 * per_scope[(t, d)]
        if share < 0.04:
            assert (t, d, c) not in got


def test_quantiles_within_rank_bound(spark, sf001):
    values = defaultdict(list)
    for (t, _, c), f in _exact_frequencies(sf001).items():
        if c is not None:
            values[t].append(f)
    got = {r[0]: r[1:] for r in approx.tac_frequency_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for t, v in values.items():
        v.sort()
        n = len(v)
        for q, estimate in zip((0.5, 0.9, 0.99), got[t]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == estimate]
            assert ranks, (t, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9 or target in ranks
