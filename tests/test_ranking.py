"""Distributed ranks, top-k and learned thresholds against brute force."""

import random

from pyspark.sql import functions as F

from wordbond.operators import analysis, judgements
from wordbond.operators.ranking import global_position


def test_global_position_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), rng.randint(0, 30), f"w{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, w string").repartition(5)
    got = {(r["g"], r["w"]): r["position"] for r in global_position(df, ["g"], [F.col("v").desc(), F.col("w")]).collect()}
    want = {}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == want


def test_top_k_per_decade(spark):
    rng = random.Random(3)
    rows = [("c", 1990 + 10 * (i % 3), f"a{i}", f"b{i}", rng.randint(1, 30), rng.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "corpus string, decade int, w1 string, w2 string, c12 bigint, npmi double")
    got = sorted((r["decade"], r["rank"], r["w1"]) for r in analysis.top_collocations_per_decade(df, 5, 10).collect())
    want = []
    for d in (1990, 2000, 2010):
        cand = sorted((r for r in rows if r[1] == d and r[4] >= 10), key=lambda r: (-round(r[5], 9), -r[4], r[2], r[3]))
        want += [(d, i + 1, r[2]) for i, r in enumerate(cand[:5])]
    assert got == sorted(want)


def test_learned_threshold_matches_exhaustive_search(spark):
    rng = random.Random(11)
    rows = []
    for i in range(120):
        score = round(rng.uniform(-0.5, 1.0), 2)
        rows.append(("c", 1990, f"a{i}", f"b{i}", score, rng.random() < (score + 0.5) / 1.5))
    scores = spark.createDataFrame([r[:5] for r in rows], "corpus string, decade int, w1 string, w2 string, npmi double")
    labels = spark.createDataFrame([r[:4] + (r[5],) for r in rows], "corpus string, decade int, w1 string, w2 string, label boolean")
    got = judgements.learn_npmi_threshold(labels, scores).collect()[0]
    positives = sum(r[5] for r in rows)
    best = None
    for t in sorted({r[4] for r in rows}):
        tp = sum(1 for r in rows if r[4] >= t and r[5])
        fp = sum(1 for r in rows if r[4] >= t and not r[5])
        f1 = 2 * tp / (2 * tp + fp + positives - tp)
        if best is None or (f1, t) >= best:
            best = (f1, t)
    assert abs(got["f1"] - best[0]) < 1e-12 and got["min_npmi"] == best[1]
    assert got["examples"] == 120 and got["positives"] == positives


def test_classifier_beats_the_majority_on_held_out_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        npmi = rng.uniform(-0.5, 1.0)
        c12 = rng.randint(1, 50)
        rows.append(("c", 1990, f"a{i}", f"b{i}", c12, 60, 70, 1000, npmi * 3, 0.05, npmi, 100.0, npmi / 100.0, npmi > 0.4))
    cols = "corpus string, decade int, w1 string, w2 string, c12 bigint, c1 bigint, c2 bigint, n bigint, pmi double, p12 double, npmi double, npmi_sum double, rel_npmi double"
    shares = spark.createDataFrame([r[:13] for r in rows], cols)
    labels = spark.createDataFrame([r[:4] + (r[13],) for r in rows], "corpus string, decade int, w1 string, w2 string, label boolean")
    train, test = labels.where(F.substring("w1", 2, 5).cast("int") % 3 != 0), labels.where(F.substring("w1", 2, 5).cast("int") % 3 == 0)
    features = judgements.pair_features(shares)
    model = judgements.train_collocation_classifier(train, features)
    scored = judgements.classify_pairs(model, features).join(test, ["corpus", "decade", "w1", "w2"])
    accuracy = scored.where(F.col("is_collocation") == F.col("label")).count() / scored.count()
    majority = max(test.where("label").count(), test.where("not label").count()) / test.count()
    assert accuracy > majority + 0.1
