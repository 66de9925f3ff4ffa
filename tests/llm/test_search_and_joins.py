"""Ranked search, spelling groups and the n-gram Jaccard join against brute-force versions, on small made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest

from wordbond.llm import jaccard, search, treap, word_forms

#: The extra columns have names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, terms string, set_id string, score int, word int, group int"


def _rows(spark, texts):
    return spark.createDataFrame([(i, x, "t", "s", 1, 2, 3) for i, x in texts], SCHEMA).repartition(3)


def _components(ids, linked):
    """The least id that each id reaches over the linked pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(texts, query, limit):
    """Scores of all texts, one by one."""
    terms = [_terms(x) for _, x in texts]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    found = []
    for (i, _), own in zip(texts, terms):
        score, m = 0, 100 - 50 + 50 * len(own) * n // max(total, 1)
        for t in set(_terms(query)) & set(own):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in terms) + 1)))
            score += weight * (1_000_000_000 * own.count(t) // (1000 * own.count(t) + 20 * m))
        if score > 0:
            found.append((-score, i is not None, i or 0, i))
    return [(rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:limit], 1)]


@pytest.mark.parametrize("block_terms", [60, 2_000_000])
def test_search_equals_scoring_every_text(spark, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    rng = random.Random(4)
    texts = [(i, " ".join(f"w{int(40 * rng.random() ** 2)}" for _ in range(rng.randint(0, 30)))) for i in range(-20, 90)]
    texts += [(200, texts[3][1]), (201, texts[3][1]), (202, None), (203, ""), (204, "-- ,;\x7f"), (205, "É é W1,w2;W1"), (206, "w7 " * 5000), (None, "w1 w5"), (3, "w1 w1")]
    queries = [(i, " ".join(f"w{rng.randint(0, 45)}" for _ in range(rng.randint(1, 12)))) for i in range(15)]
    queries += [(50, queries[0][1]), (51, None), (52, ""), (53, "unheard-of"), (54, "é É w1 w1"), (None, "W7!")]
    docs = _rows(spark, texts)
    got = collections.defaultdict(list)
    for r in search.search(*search.build_index(docs), spark.createDataFrame(queries, "item_id bigint, text string"), limit=7).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    for item, query in queries:
        assert sorted(got[item]) == _best(texts, query, 7), query


def test_search_of_nothing(spark):
    none, query = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id bigint, text string")
    assert search.search(*search.build_index(none), query).count() == 0
    assert search.search(*search.build_index(some), query.limit(0)).count() == 0


def test_treap_finds_the_best_columns():
    rng = np.random.default_rng(1)
    for height in (0, 1, 5):
        side = 1 << height
        grid = rng.integers(0, 4, (side, side)) * (rng.random((side, side)) < 0.4)
        grid[0, 0] = 1
        rows, columns = np.nonzero(grid)
        tree = treap.Treap(treap.packed_tree(rows, columns, grid[rows, columns], height))
        asked = np.unique(rng.integers(0, side, 6))
        weights = rng.integers(1, 9, len(asked))
        sums = weights @ grid[asked]
        want = sorted((-s, c) for c, s in enumerate(sums) if s > 0)[:5]
        assert list(zip(*(x.tolist() for x in tree.best(asked, weights, 5)))) == [(c, -s) for s, c in want]


def _one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def test_spelling_groups_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdé", k=rng.randint(5, 8))) for _ in range(150)]
    # Made-up misspellings of each word, some of them of misspellings.
    for _ in range(250):
        w, at = rng.choice(words), rng.randint(0, 6)
        words.append(rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice("abéz") + w[at:], w[:at] + "b" + w[at + 1 :]]))
    counts = {w: int(5 ** rng.uniform(1, 4)) for w in words} | {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "short": 99, "rarely": 4, "x" * 3000: 9, "x" * 3001: 50}
    tied = {"zzzzzzb": 30, "zzzzzzc": 30, "zzzzzza": 6}
    rows = [(w,) for w, n in (counts | tied).items() for _ in range(n)] + [(None,), ("",)]
    got = {r["word"]: r for r in word_forms.spelling_groups(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in (counts | tied).items() if len(w) >= 6 and n >= 5}
    assert set(got) == set(kept)
    form = {}
    for w, n in kept.items():
        near = [x for x in kept if _one_apart(w, x)]
        best = min(near, key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 5 * n else None
        assert (got[w]["form"], got[w]["n"], got[w]["n_near"], got[w]["form_n"]) == (form[w], n, len(near), kept.get(form[w]))
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        assert got[w]["root"] == root
    assert form["aaaaaa"] == "aaaaaaa" and got["aaaaaa"]["root"] == "aaaaaaaa" and form["zzzzzza"] == "zzzzzzb"
    assert word_forms.spelling_groups(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    texts = [(1, "Naïve ÉCOLE, o'clock x2y"), (2, None), (3, ""), (None, "Ab")]
    got = [tuple(r) for r in word_forms.letter_runs(_rows(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted([(1, "naïve"), (1, "École"), (1, "o"), (1, "clock"), (1, "x"), (1, "y"), (None, "ab")], key=str)


def _shingles(text, size):
    words = bytes(text or "", "utf8").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("group", "size", "percent"), [(256, 3, 90), (4, 3, 90), (4, 5, 80)])
def test_jaccard_groups_equal_comparing_all_pairs(spark, monkeypatch, group, size, percent):
    monkeypatch.setattr(jaccard, "GROUP", group)
    rng = random.Random(7)
    bases = [" ".join(f"w{int(300 * rng.random() ** 2)}" for _ in range(rng.randint(1, 120))) for _ in range(40)]
    texts = bases + [_edited(rng, rng.choice(bases), rng.randint(0, 4)) for _ in range(160)]
    chain = bases[5] + " " + " ".join(f"c{i}" for i in range(100))
    for _ in range(40):  # A chain of small changes: its ends share little.
        chain = _edited(rng, chain, 1)
        texts.append(chain)
    texts += [None, None, "", " \t\n", "a", "A", "a b", "b a", "a b c", "a b c d", "w1 " * 4000, "same " * 3, texts[0].upper(), texts[0]]
    rows = list(enumerate(texts, -3))
    got = {r["doc_id"]: r for r in jaccard.similar_groups(_rows(spark, rows), size, percent).collect()}
    sets = {i: _shingles(x, size) for i, x in rows}
    alike = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    least = _components(sets, [(i, j) for i in sets for j in sets if i < j and alike(sets[i], sets[j])])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), least[i]) for i in sets}


def test_jaccard_of_odd_rows(spark):
    """Missing and repeated ids take part; every row comes back."""
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "alone here now"), (8, None)]
    got = sorted((tuple(r) for r in jaccard.similar_groups(_rows(spark, rows), 3, 90).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (8, 0, 8)], key=str)
    assert jaccard.similar_groups(_rows(spark, rows).limit(0), 3, 90).count() == 0
