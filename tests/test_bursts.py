"""Spans in fashion against trying every sequence of states, on small made-up counts."""

import itertools
import math
import random

import pytest

from wordbond.operators.bursts import pair_bursts


def _cheapest(c, n):
    """All states of all decades, one sequence after another."""
    p, decades = sum(c) / sum(n), len(n)
    best = None
    for raised in itertools.product([0, 1], repeat=decades):
        cost = sum(math.log(decades) for a, b in zip((0, *raised), raised) if b > a)
        for k, m, r in zip(c, n, raised):
            q = p * (1 + r)
            cost -= k * math.log(q) + (m - k) * math.log(1 - q)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, raised)
    gains = [k * math.log(2) + (m - k) * (math.log(1 - 2 * p) - math.log(1 - p)) for k, m in zip(c, n)]
    runs, at = [], 0
    for r, group in itertools.groupby(best[1]):
        size = len(list(group))
        if r:
            runs.append((1900 + 10 * at, 1900 + 10 * (at + size - 1), sum(c[at : at + size]), sum(gains[at : at + size])))
        at += size
    return runs


def test_runs_equal_the_cheapest_of_all_sequences(spark):
    rng = random.Random(8)
    n = [900, 40, 1200, 700, 3, 1500, 800, 2000]
    counts = {}
    for i in range(120):
        hot = set(rng.sample(range(8), 3))
        counts[f"w{i}"] = [min(m - 1, rng.randint(0, 30)) if d in hot else rng.choice([0, 0, 1, 3]) for d, m in enumerate(n)]
    counts["everywhere"] = [m - 1 for m in n]  # Twice its share would be more than all.
    counts["once"] = [0, 0, 1, 0, 0, 0, 0, 0]
    rows = [("c", 1900 + 10 * d, w, "x", k, n[d]) for w, c in counts.items() for d, k in enumerate(c) if k]
    rows.append(("other", 1500, "w1", "x", 5, 5))
    got = {}
    for r in pair_bursts(spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, c12 bigint, n bigint")).collect():
        got.setdefault((r["corpus"], r["w1"]), []).append(tuple(r)[3:])
    assert {k for k, _ in got} == {"c"}
    for w, c in counts.items():
        want = [] if 2 * sum(c) >= sum(n) else _cheapest(c, n)
        runs = sorted(got.get(("c", w), []))
        assert [r[:3] for r in runs] == [r[:3] for r in want], w
        assert [r[3] for r in runs] == pytest.approx([r[3] for r in want], abs=1e-6)


def test_no_counts(spark):
    assert pair_bursts(spark.createDataFrame([], "corpus string, decade int, w1 string, w2 string, c12 bigint, n bigint")).count() == 0
