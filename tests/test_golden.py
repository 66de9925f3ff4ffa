"""A 13-line corpus whose pairs pass the absolute test, the relative test, both or neither."""

import pytest
from made_tables import make_records, make_stopwords

from wordbond.operators import counts, scores, selection
from wordbond.plans import pipeline
from wordbond.sources.store import read_report, write_report

GOLDEN = [
    "New York\t1990\t6",
    "new york\t1999\t2",
    "new car\t1995\t2",
    "new wine\t1996\t1",
    "red car\t1991\t3",
    "red wine\t1992\t4",
    "old york\t1993\t1",
    "The car\t1994\t50",
    "wine of\t1994\t40",
    "new york\t2000\t5",
    "new car\t2003\t1",
    "hong kong\t2009\t4",
    "תל אביב\t2005\t10",
]

# decade, w1, w2, c12, c1, c2, n, npmi, rel_npmi (5 decimals)
EXPECTED = [
    (1990, "red", "wine", 4, 7, 5, 19, 0.49763, 0.50466),
    (1990, "new", "york", 8, 11, 9, 19, 0.49568, 0.50267),
    (1990, "red", "car", 3, 7, 5, 19, 0.26422, 0.26795),
    (1990, "old", "york", 1, 1, 9, 19, 0.25377, 0.25735),
    (1990, "new", "car", 2, 11, 5, 19, -0.16424, -0.16656),
    (1990, "new", "wine", 1, 11, 5, 19, -0.36098, -0.36608),
    (2000, "hong", "kong", 4, 4, 4, 20, 1.0, 0.30577),
    (2000, "תל", "אביב", 10, 10, 10, 20, 1.0, 0.30577),
    (2000, "new", "york", 5, 6, 5, 20, 0.86848, 0.26556),
    (2000, "new", "car", 1, 6, 1, 20, 0.40190, 0.12289),
]


@pytest.fixture(scope="module")
def golden(spark):
    return make_records(spark, GOLDEN), make_stopwords(spark, ["the", "of"])


def _shares(records, stops):
    clean = pipeline.clean_records(records, stops, ["c"])
    return scores.relative_npmi(scores.score_npmi(counts.with_marginals(counts.pair_counts(clean))))


def test_counts_and_scores(golden):
    rows = _shares(*golden).collect()
    got = sorted(
        (r["decade"], r["w1"], r["w2"], r["c12"], r["c1"], r["c2"], r["n"], round(r["npmi"], 5), round(r["rel_npmi"], 5))
        for r in rows
    )
    assert got == sorted(EXPECTED)
    sums = {r["decade"]: round(r["npmi_sum"], 5) for r in rows}
    assert sums == {1990: 0.98608, 2000: 3.27038}


def test_selection_at_two_threshold_pairs(golden):
    records, stops = golden
    high = pipeline.find_collocations(records, stops, ["c"], 0.8, 0.3)
    assert sorted((r["decade"], r["w1"], r["w2"]) for r in high.collect()) == sorted(
        [(1990, "red", "wine"), (1990, "new", "york"), (2000, "hong", "kong"), (2000, "תל", "אביב"), (2000, "new", "york")]
    )
    assert pipeline.find_collocations(records, stops, ["c"], "0.5", "0.2").count() == 7


def test_report_lines_in_order(spark, golden, tmp_path):
    records, stops = golden
    chosen = pipeline.find_collocations(records, stops, ["c"], 0.8, 0.3)
    lines = [r["line"] for r in selection.report_lines(chosen).orderBy("position").collect()]
    assert lines == [
        "1990\tred wine\t0.49763",
        "1990\tnew york\t0.49568",
        "2000\thong kong\t1.00000",
        "2000\tתל אביב\t1.00000",
        "2000\tnew york\t0.86848",
    ]
    out = str(tmp_path / "report")
    write_report(chosen, out)
    files = sorted((tmp_path / "report").glob("part-*"))
    text = "".join(f.read_text(encoding="utf-8") for f in files)
    assert text == "".join(line + "\n" for line in lines)
    assert read_report(spark, out).count() == 5
    with pytest.raises(Exception):
        write_report(chosen, out)


def test_published_thresholds_report(golden):
    records, stops = golden
    chosen = pipeline.find_collocations(records, stops, ["c"])
    lines = [r["line"] for r in selection.report_lines(chosen).orderBy("position").collect()]
    assert len(lines) == 7
    assert lines[0] == "1990\tred wine\t0.49763"
