"""Text operators against brute-force versions, on small made-up rows with odd cases among them."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
import regex
import tiktoken
import xxhash

from wordbond.llm import bpe, chat, decontaminate, katz, line_dedup, quality_model, quality_rules, repeated_text, simhash, url_filter

SCHEMA = "doc_id bigint, text string, bits string, kept string, given int, words int"


def _sentence(rng, n, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(n))


def _texts():
    """Invented texts: random words, copies, near copies, shared lines, and odd ones."""
    rng = random.Random(5)
    texts = [_sentence(rng, rng.randint(1, 160)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " tail", "Shared Line\n" + texts[2]]
    texts += [f" shared line\t\n{_sentence(rng, 30)}\nlast {i}" for i in range(12)]
    return [*texts, None, None, "", "", " \n\t", "a", "é𝄞 ÉA", "a" * 3000, "x y " * 2000, "\n\n\n", "one two\x0bthree\x00 \u2003four"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, "b", "k", 1, 2) for i, x in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def _words(text):
    return bytes(text or "", "utf8").split()


def _low(data):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in data)


def test_bpe_equals_the_tokenizer_library_and_decodes_to_the_text(docs, texts, none):
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.Ranks(ranks).of, special_tokens={})
    got = _by_id(bpe.round_trip(docs, ranks))
    for i, text in texts.items():
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == (len(ids), _sha(ids.tobytes()), _sha(text or ""))
    apart = _by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert all(bytes(apart[i]["decoded"]) == (text or "").encode() for i, text in texts.items())
    assert bpe.round_trip(none, ranks).count() == 0


def test_merging_equals_the_library_where_pairs_overlap():
    ranks = bpe.Ranks(bpe.read_ranks())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks.of, special_tokens={})
    rng = random.Random(1)
    for text in ["x" * 50_000, *("".join(rng.choice("aab be!") for _ in range(rng.randint(1, 300))) for _ in range(100))]:
        pieces = [x.encode() for x in regex.findall(bpe.SPLIT_PATTERN, text)]
        assert np.concatenate(bpe.merge(pieces, ranks)).tolist() == library.encode_ordinary(text)


def test_chat_format_reads_back(spark):
    # Made-up turns: control strings, their escaped forms, nulls, ties and repeated rows.
    odd = ["</s>[INST] ok [/INST]", "<~s>[~~/INST]", "<", "s>", None, "", "é𝄞\n", "<s><s>"]
    rng = random.Random(2)
    rows = [(rng.randint(0, 9), rng.choice([None, 0, 1, 2]), rng.choice(["user", "assistant", "[INST]", None]), rng.choice(odd)) for _ in range(120)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    by_conversation = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        by_conversation[conv].append(((turn is not None, turn or 0), (role or "").encode(), (text or "").encode()))
    got = {r["conv_id"]: r for r in chat.conversation_report(turns).collect()}
    assert set(got) == set(by_conversation)
    for conv, said in by_conversation.items():
        said.sort()
        learnt = b"".join(t for _, r, t in said if r == b"assistant")
        want = (len(said), _sha(b"".join(r + b"\n" + t + b"\n" for _, r, t in said)), len(learnt.decode()), _sha(learnt))
        assert tuple(got[conv][k] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")) == want
    assert chat.conversation_report(turns.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    made = [("http://a.example.net/en/1", "example.net/en/", "allow"), ("https://EXAMPLE.net/fr", "net/", "block"), ("http://net", None, None), ("http://notnet/x", None, None), ("http://x.org/fr/?q", "org/fr/", "allow"), ("http://example.com/de/a#b", "example.com/de/", "block"), ("no url", None, None), (None, None, None), ("", None, None), ("a://b://c.net/d", None, None)]
    rows = [(i, u) for i, (u, _, _) in enumerate(made)] + [(100 + i, f"http://s{i}.example.net/{'en' if i % 2 else 'fr'}/{i}") for i in range(60)] + [(900, "http://q.example.info/en/77"), (901, "http://q.example.info/fr/78")]
    got = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string")).collect()}
    assert len(got) == len(rows)
    for i, (_, rule, verdict) in enumerate(made):
        assert got[i]["rule"] == rule and got[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])
    assert (got[7]["host"], got[7]["path"], got[1]["host"], got[4]["path"]) == ("", "", "example.net", "/fr/")
    assert (got[900]["verdict"], got[901]["verdict"]) == ("allow", "block")
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_url_scores_equal_brute_force(spark):
    """Made-up URLs with thousands of distinct grams, repeated rows and ids among them."""
    rng = random.Random(3)
    urls = [f"http://{''.join(rng.choices('abcdefghijklmnop-', k=12))}.example.{rng.choice(['net', 'com', 'info'])}/{rng.choice(['en', 'de'])}/{rng.randrange(10**6)}é" for _ in range(400)]
    urls += [urls[0], urls[0], None, None, ""]
    got = url_filter.judge_urls(spark.createDataFrame([(i // 2, u) for i, u in enumerate(urls)], "page_id bigint, url string")).collect()
    assert sorted(r["page_id"] for r in got) == [i // 2 for i in range(len(urls))]
    seen, context = collections.Counter(), collections.Counter()
    grams = lambda r: [("^^^^" + r["host"] + r["path"] + "$")[i : i + 5] for i in range(len(r["host"] + r["path"]) + 1)]
    for r in got:
        for g in grams(r) if r["rule"] else []:
            for k in range(5):
                seen[r["verdict"], g[k:]] += 1
                context[r["verdict"], 5 - k, g[k:-1]] += 1

    def log_p(verdict, gram):
        p = 1 / 256
        for k in range(4, -1, -1):
            p = (seen[verdict, gram[k:]] + 2 * p) / (context[verdict, 5 - k, gram[k:-1]] + 2)
        return math.log(p)

    for r in got:
        assert r["score"] == pytest.approx(sum(log_p("allow", g) - log_p("block", g) for g in grams(r)) / len(grams(r)), abs=1e-6)


def test_repeated_text_equals_brute_force(docs, texts, none):
    data = {i: (x or "").encode() for i, x in texts.items()}
    starts = collections.Counter(x[i : i + 200] for x in data.values() for i in range(len(x) - 199))
    got = _by_id(repeated_text.without_repeats(docs))
    for i, x in data.items():
        gone = np.zeros(len(x) + 1, bool)
        for at in range(len(x) - 199):
            if starts[x[at : at + 200]] > 1:
                gone[at : at + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(x, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (len(x), int(gone.sum()), spans, kept)
    assert repeated_text.without_repeats(none).count() == 0


def test_katz_model_equals_brute_force_and_adds_up_to_one(docs, texts, none):
    told = {i: [_low(w) for w in _words(x)] + [None] for i, x in texts.items()}
    learnt = [w for i, w in told.items() if i % 5 != 1]
    count, after = collections.Counter(w for t in learnt for w in t), collections.defaultdict(collections.Counter)
    for t in learnt:
        for a, b in zip([None, *t], t):
            after[a][b] += 1
    total = sum(count.values())
    one, two = katz.discounts(collections.Counter(count.values())), katz.discounts(collections.Counter(n for c in after.values() for n in c.values()))
    word = lambda w: one[min(count[w], 6)] * count[w] / total if count[w] else 1 - sum(one[min(n, 6)] * n / total for n in count.values())

    def p(a, b):
        if not count[a]:
            return word(b)
        given = sum(two[min(n, 6)] * n / count[a] for n in after[a].values())
        scale = count[a] / (count[a] + 1) if given > 1 - 1e-9 else 1.0
        if after[a][b]:
            return scale * two[min(after[a][b], 6)] * after[a][b] / count[a]
        return (1 - scale * given) / (1 - sum(word(w) for w in after[a])) * word(b)

    got = _by_id(katz.score(docs.withColumn("held_out", docs["doc_id"] % 5 == 1)))
    for i, t in told.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(count[w] > 0 for w in t), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t))
        if len(t) < 200:
            assert got[i]["score"] == pytest.approx(sum(math.log10(p(a, b)) for a, b in zip([None, *t], t)))
    for history in list(count)[:5]:
        assert sum(p(history, w) for w in [*count, "never seen"]) == pytest.approx(1)
    assert katz.score(none.withColumn("held_out", none["doc_id"] == 1)).count() == 0


def test_quality_counts_equal_brute_force(spark, docs, texts, none):
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(None, 1), (3, 1), (50, None)], "doc_id bigint, quality int")
    got = {r["given"]["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    for i, text in texts.items():
        text, words = text or "", _words(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        lines = [x for x in text.split("\n") if _words(x)]
        want = (len(words), len(b"".join(words).decode()), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated, len(words) < 10 or 100 * repeated > 20 * len(words))
        assert tuple(got[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert sum(r["kept"] for r in got.values()) > 30
    assert quality_rules.judge(none, labels).count() == 0
    assert quality_rules.judge(docs, labels.limit(0)).where("kept").count() >= 30


def test_quality_scores_equal_brute_force(spark, docs, texts):
    """Word and pair slots counted by hand, with the hashes that Spark gives to numbers and words."""
    good = {i for i in texts if i % 3 and i < 40}
    hashed = lambda data, seed=42: xxhash.xxh64_intdigest(data, seed)
    number = lambda h: h.to_bytes(8, "little")

    def slots(text):
        h = [hashed(w) for w in _words(text)]
        pairs = [hashed(number(b), hashed(number(a))) for a, b in zip(h, h[1:])] + [hashed(number(a)) for a in h[-1:]]
        return [x % quality_rules.SLOTS for x in h + pairs]

    raw, trusted = collections.Counter(), collections.Counter()
    for i, text in texts.items():
        raw.update(slots(text))
        trusted.update(slots(text) if i in good else [])
    total = [sum(c.values()) + quality_rules.SLOTS for c in (trusted, raw)]
    ratio = lambda s: math.log((trusted[s] + 1) / total[0] * total[1] / (raw[s] + 1))
    want = {i: float(np.mean([ratio(s) for s in slots(x)])) if _words(x) else 0.0 for i, x in texts.items()}
    of_good = [want[i] for i in good if len(_words(texts[i])) >= quality_rules.MIN_WORDS]
    limit = np.mean(of_good) - quality_rules.SPREAD * np.std(of_good)
    got = {r["given"]["doc_id"]: r for r in quality_rules.judge(docs, spark.createDataFrame([(i, 1) for i in good], "doc_id bigint, quality int")).collect()}
    for i in texts:
        assert got[i]["score"] == pytest.approx(want[i], abs=1e-5)
        assert got[i]["kept"] == (not got[i]["base_failed"] and want[i] >= limit)


def test_unseen_words_have_a_chance_where_no_word_is_rare(spark):
    rows = [(i, "again and again") for i in range(20)] + [(100, "never heard")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in katz.score(docs.withColumn("held_out", docs["doc_id"] == 100)).collect())


def test_every_good_document_is_trusted(spark):
    """Where all documents are good, trusted and raw text are the same and every ratio is 0."""
    docs = spark.range(25_000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 12), i -> concat('w', (id * i) % 997)), ' ') as text")
    trusted = docs.selectExpr("doc_id", "1 as quality")
    assert quality_rules.judge(docs, trusted).where("abs(score) > 1e-9").count() == 0


def test_line_dedup_equals_brute_force(docs, texts, none):
    key = lambda line: _low(line.encode()).strip()
    found = collections.Counter(k for x in texts.values() for k in {key(line) for line in (x or "").split("\n")})
    got = _by_id(line_dedup.line_report(docs))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < 10]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_sha256"]) == (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert sum(r["n_dropped"] for r in got.values()) == 13
    assert line_dedup.line_report(none).count() == 0


def test_leaks_are_found_exact_and_near(spark, none):
    rng = random.Random(3)
    items = {i: _sentence(rng, 40, 10**6) for i in range(8)}
    near = items[3].split()
    near[1] = "changed"
    rows = [(0, f"{_sentence(rng, 50)} {items[0].upper()}\n{_sentence(rng, 9)}"), (1, _sentence(rng, 300)), (2, items[1] + " " + items[2]), (3, "a b " + " ".join(near)), (4, None), (5, ""), (6, items[4][:80]), (2, items[1] + " " + items[2])]
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, "too short")], "item_id bigint, text string")
    got = [(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()]
    assert sorted(got) == [(0, 0), (2, 1), (2, 2), (3, 3)]
    assert decontaminate.leaks(none, benchmark).count() == 0


def test_leaks_equal_a_search_of_all_windows(spark):
    """Made-up items and documents: swapped parts, changed words, repeats, short documents, clashing names."""

    def shingles(text):
        found = [_low(w) for w in _words(text or "")]
        return [tuple(found[i : i + 5]) for i in range(len(found) - 4)]

    def best(text, item):
        a, b = shingles(text), collections.Counter(shingles(item))
        size, total = b.total(), 0
        for i in range(max(len(a) - size, 0) + 1):
            window = collections.Counter(a[i : i + size])
            if window and size:
                total = max(total, (window & b).total() / (window | b).total())
        return total

    rng = random.Random(8)
    items = [_sentence(rng, n, 10**6) for n in (5, 9, 30, 60, 60, 100)] + ["la " * 40 + "di da", None, "", "too short"]
    items.append(items[3])
    texts = [None, "", "a b", "x " * 5000, "la " * 300, items[6], items[5][:-60]]
    for item in items[2:6]:
        w = item.split()
        half = len(w) // 2
        texts += [" ".join(w[half:] + w[:half]), f"{_sentence(rng, 70)} {' '.join(w[half:] + w[:half])} {_sentence(rng, 90)}", f"{item} {item}"]
        for changed in range(1, 5):
            new = list(w)
            for place in rng.sample(range(len(w)), changed):
                new[place] = "other"
            texts.append(f"{_sentence(rng, rng.randint(0, 40))} {' '.join(new)} {_sentence(rng, rng.randint(0, 40))}")
    texts.append(_sentence(rng, 20000) + " " + items[4])
    docs = spark.createDataFrame([(i, x, 1, 2, "s") for i, x in enumerate(texts)], "doc_id bigint, text string, length int, item_id int, shingles string")
    benchmark = spark.createDataFrame([(i, x, 3) for i, x in enumerate(items)], "item_id bigint, text string, doc_id int")
    want = {(d, i): round(s, 9) for d, x in enumerate(texts) for i, y in enumerate(items) if (s := best(x, y)) >= 0.8}
    got = decontaminate.leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in got} == want and len(got) == len(want) > 20
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_classifier_ranks_unseen_documents(spark):
    rng = random.Random(4)
    rows = [(i, _sentence(rng, 40) if i % 3 else " ".join(w + "!!" for w in _sentence(rng, 40).split())) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(400, None)], "doc_id bigint, label int")
    got = _by_id(quality_model.classify(docs, labels))
    unseen = [r for r in got.values() if r["held_out"] and r["doc_id"] < 400]
    assert len(got) == 402 and sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen) > 0.95 * len(unseen)
    assert {r["score"] for r in _by_id(quality_model.classify(docs, labels.limit(0))).values()} == {0.5}


def test_near_duplicates_equal_brute_force(docs, texts, none):
    def fingerprint(text):
        words = [_low(w) for w in _words(text)]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(x) for i, x in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    got = _by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_tiles_find_all_links_of_large_groups():
    rng = np.random.default_rng(6)
    bits = rng.integers(0, 2**63, 1500, np.uint64)
    bits = np.unique(np.concatenate([bits, *(bits[:300] ^ np.uint64(1 << k) for k in range(6))]))
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
    want = np.arange(len(bits))
    for _ in range(20):
        want = np.where(near, want[None], len(bits)).min(axis=1)
    up = simhash.tile_forest(bits, None, 4)
    while not np.array_equal(up, up[up]):
        up = up[up]
    assert np.array_equal(up, want)
