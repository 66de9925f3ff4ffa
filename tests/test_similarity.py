"""Similar words, spelling variants and clusters against brute-force versions, on small made-up scores."""

import collections
import itertools
import math
import random

import pytest

from wordbond.operators import similarity
from wordbond.operators.clusters import word_clusters
from wordbond.operators.similarity import similar_words, spelling_variants

SCHEMA = "corpus string, decade int, w1 string, w2 string, c12 bigint, npmi double"


def _scores(seed, words, partners, links):
    """Groups of words that share partners, and a few partners that nearly all words have."""
    rng, rows = random.Random(seed), {}
    for i, w in enumerate(words):
        own = rng.sample(range(8 * (i % 6), 8 * (i % 6) + 12), links)
        for p in [*own, *(x for x in range(100, 104) if rng.random() < 0.8)]:
            rows["c", rng.choice([1900, 1910]), w, f"p{p % partners}"] = rng.uniform(-0.2, 0.2) if p >= 100 else rng.uniform(0, 1)
            rows["c", 1920, f"p{p % partners}", w] = rng.uniform(0, 0.5)
    rows |= {("d", 1900, w, "p1"): 0.5 for w in words[:3]}
    return [(*k, rng.randint(1, 9), s) for k, s in rows.items()]


def _cosines(rows):
    profile = collections.defaultdict(lambda: collections.defaultdict(float))
    for corpus, _, w1, w2, _, npmi in rows:
        if npmi > 1e-9:
            profile[corpus, w1]["right", w2] += npmi
            profile[corpus, w2]["left", w1] += npmi
    length = {k: math.sqrt(sum(x * x for x in p.values())) for k, p in profile.items()}
    for a, b in itertools.combinations(sorted(profile), 2):
        shared = profile[a].keys() & profile[b].keys()
        if a[0] == b[0] and shared:
            yield a, b, len(shared), sum(profile[a][k] * profile[b][k] for k in shared) / length[a] / length[b], min(len(profile[a]), len(profile[b]))


@pytest.mark.parametrize("least", [0.3, 0.7])
def test_no_similar_word_is_missed(spark, least):
    rows = _scores(1, [f"w{i}" for i in range(60)], 200, 7)
    got = {(r["corpus"], r["word"], r["similar_word"]): (r["shared_partners"], round(r["similarity"], 9)) for r in similar_words(spark.createDataFrame(rows, SCHEMA), least).collect()}
    want = {(a[0], a[1], b[1]): (n, round(s, 9)) for a, b, n, s, partners in _cosines(rows) if s >= least and partners >= 5}
    assert len(want) > 10 and got == want


def test_only_similar_words_are_compared_in_full(spark):
    # Made-up scores: all words share a partner, but only w0 leans on it enough to be similar to the others.
    scores = {f"w{i}": (5.0, 0.1) if i == 0 else (1.0, 0.7746) for i in range(60)}
    rows = [("c", 1900, w, p, 1, x) for w, (common, own) in scores.items() for p, x in [("all", common), *((f"{w}-{k}", own) for k in range(5))]]
    handed, compare = [], similarity.compared

    def counted(couples, *more):
        handed.append(couples.count())
        return compare(couples, *more)

    similarity.compared = counted
    try:
        assert similar_words(spark.createDataFrame(rows, SCHEMA), 0.3).count() == 59
    finally:
        similarity.compared = compare
    assert handed == [59]


def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    cut = lambda x: {x[:i] + x[i + 1 :] for i in range(len(x))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in cut(b) or b in cut(a)


def test_spelling_variants_equal_brute_force(spark):
    words = ["colour", "color", "colours", "Colour", "coolr", "", "a", "b", "ab", "ba", "𝄞a", "𝄞b", "é", "é", "...", "..", "x" * 500, "x" * 501, "x" * 250 + "y" + "x" * 250]
    rows = _scores(2, words, 3, 7)
    used = collections.Counter()
    for corpus, _, w1, w2, n, _ in rows:
        for w in {w1, w2}:
            used[corpus, w] += n
    want = {}
    for a, b, n, s, _ in _cosines(rows):
        if s >= 0.2 and _one_apart(a[1], b[1]):
            word, variant = sorted((a, b), key=lambda k: (-used[k], k[1]))
            want[a[0], word[1], variant[1]] = (used[word], used[variant], n, round(s, 9))
    got = {tuple(r)[:3]: (*tuple(r)[3:6], round(r["similarity"], 9)) for r in spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(want) > 10 and got == want


def test_clusters_equal_voting_by_hand(spark):
    rng = random.Random(3)
    pairs = {("c", rng.choice([1900, 1910, 1920]), f"w{int(40 * rng.random() ** 2)}", f"w{rng.randint(0, 40)}", 1, 0.9) for _ in range(90)} | {("d", 1900, "w1", "w1", 1, 0.9), ("d", 1900, "a", "b", 1, 0.9)}
    weight = collections.Counter()
    for k in {(c, d, *sorted((a, b))) for c, d, a, b, _, _ in pairs if a != b}:
        weight[k[0], k[2], k[3]] += 1
        weight[k[0], k[3], k[2]] += 1
    label = {(c, a): a for c, a, _ in weight}
    for _ in range(20):
        votes = collections.defaultdict(collections.Counter)
        for (c, a, b), n in weight.items():
            votes[c, a][label[c, b]] += n
        for k in label:
            votes[k][label[k]] += max(n for (c, a, _), n in weight.items() if (c, a) == k)
        label = {k: min(v, key=lambda x: (-v[x], x)) for k, v in votes.items()}
    got = {(r["corpus"], r["word"]): (r["cluster"], r["cluster_size"]) for r in word_clusters(spark.createDataFrame(sorted(pairs), SCHEMA)).collect()}
    sizes = collections.Counter((c, x) for (c, _), x in label.items())
    assert got == {k: (x, sizes[k[0], x]) for k, x in label.items()}


def test_no_scores(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_words(none).count() == spelling_variants(none).count() == word_clusters(none).count() == 0
