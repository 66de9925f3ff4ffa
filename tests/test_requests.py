"""Selection requests against a plain loop over made-up scores, negative decade sums among them."""

import random

from wordbond.operators.requests import request_selections, threshold_sweep
from wordbond.operators.scores import relative_npmi

LEVELS = [-0.75, -0.5, -0.25, 0.0, 0.25, 0.5, 1.0]


def test_sweep_and_selections_equal_a_plain_loop(spark):
    rng = random.Random(7)
    sign = {1900: 1, 1910: -1, 1920: 0}
    pairs = [("c", d, f"a{i}", f"b{i}", s * 0.25 + rng.choice(LEVELS[:-1])) for d, s in sign.items() if s for i in range(40)]
    pairs += [("c", 1920, "x", "y", 0.5), ("c", 1920, "y", "x", -0.5), ("d", 1900, "x", "y", 1.0)]
    shares = relative_npmi(spark.createDataFrame(pairs, "corpus string, decade int, w1 string, w2 string, npmi double"))
    scored = shares.collect()
    assert min(r["npmi_sum"] for r in scored) < 0 and any(r["rel_npmi"] is None for r in scored)
    limits = [(rng.choice(LEVELS), rng.choice([-0.1, 0.0, 0.02, 0.2, scored[3]["rel_npmi"]])) for _ in range(12)]
    asked = [(i, "cd"[i % 5 == 0], low, rel) for i, (low, rel) in enumerate([*limits, limits[1], (9.0, 9.0)])]
    requests = spark.createDataFrame(asked, "request_id bigint, corpus string, min_npmi double, min_rel_npmi double")

    want, chosen = {}, set()
    for request, corpus, low, rel in asked:
        for r in scored:
            if r["corpus"] == corpus:
                passed = (r["npmi"] >= low, r["rel_npmi"] is not None and r["rel_npmi"] >= rel)
                counts = want.setdefault((request, corpus, r["decade"]), [0, 0, 0, 0])
                for k, hit in enumerate([any(passed), passed == (True, False), passed == (False, True), all(passed)]):
                    counts[k] += hit
                if any(passed):
                    chosen.add((request, r["decade"], r["w1"], r["w2"]))
    got = [tuple(r) for r in threshold_sweep(shares, requests).collect()]
    assert len(got) == len(want) and {r[:3]: list(r[3:]) for r in got} == want
    rows = [tuple(r) for r in request_selections(shares, requests).select("request_id", "decade", "w1", "w2").collect()]
    assert len(rows) == len(chosen) and set(rows) == chosen
