"""Queries on the smallest shared tables and on the odd-rows copy against the reference SQL."""

import math
import os

import duckdb
import pandas as pd
import pytest

from wordbond.plans import expected_sql as sql
from wordbond.plans import queries as q

TABLES = ["gram_records", "stop_lists", "volumes", "judged_pairs", "run_requests"]

CASES = [
    ("parse_ngrams", q.parse_ngrams, sql.PARSED_NGRAMS_SQL),
    ("malformed_records", q.malformed_records, sql.MALFORMED_RECORDS_SQL),
    ("parse_reject_summary", q.parse_reject_summary, sql.REJECTS_PER_SHARD_SQL),
    ("load_stopwords", q.load_stopwords_query, sql.STOPWORDS_SQL),
    ("sample_corpus", q.sample_corpus, sql.HALF_SAMPLE_SQL),
    ("remove_stopwords", q.remove_stopwords, sql.CLEAN_RECORDS_SQL),
    ("count_grouping_sets", q.count_grouping_sets, sql.COUNT_LEVELS_SQL),
    ("relative_npmi", q.relative_npmi, sql.SHARES_SQL),
    ("filter_collocations", q.filter_collocations, sql.SELECTED_SQL),
    ("order_collocations", q.order_collocations, sql.ORDERED_SELECTION_SQL),
    ("half_corpus_collocations", q.half_corpus_collocations, sql.HALF_CORPUS_SELECTION_SQL),
    ("tokenize_bigrams", q.tokenize_bigrams, sql.BOOK_BIGRAMS_SQL),
    ("volume_collocations", q.volume_collocations, sql.BOOK_SELECTION_SQL),
    ("decade_summary", q.decade_summary, sql.DECADE_SUMMARY_SQL),
    ("top_collocations_per_decade", q.top_collocations_per_decade, sql.TOP_PAIRS_SQL),
    ("emerging_collocations", q.emerging_collocations, sql.EMERGING_SQL),
    ("word_collocates", q.word_collocates, sql.WORD_PARTNERS_SQL),
    ("stopword_impact", q.stopword_impact, sql.STOPWORD_IMPACT_SQL),
    ("stoplist_audit", q.stoplist_audit, sql.STOPLIST_ISSUES_SQL),
    ("corpus_decade_profile", q.corpus_decade_profile, sql.CORPUS_PROFILE_SQL),
    ("run_request_validation", q.run_request_validation, sql.REQUEST_CHECKS_SQL),
    ("judged_pairs_evaluation", q.judged_pairs_evaluation, sql.JUDGEMENT_AGREEMENT_SQL),
    ("learn_npmi_threshold", q.learn_npmi_threshold, sql.LEARNED_THRESHOLD_SQL),
    ("select_job", q.select_job, sql.SELECTED_SQL),
    ("approx_heavy_pairs", q.approx_heavy_pairs, sql.HEAVY_PAIRS_SQL),
    ("fold_case", q.fold_case, sql.FOLDED_NGRAMS_SQL),
    ("bucket_decade", q.bucket_decade, sql.DECADE_NGRAMS_SQL),
    ("pair_counts", q.pair_counts, sql.PAIR_COUNTS_SQL),
    ("left_counts", q.left_counts, sql.LEFT_COUNTS_SQL),
    ("right_counts", q.right_counts, sql.RIGHT_COUNTS_SQL),
    ("decade_totals", q.decade_totals, sql.DECADE_TOTALS_SQL),
    ("attach_left_count", q.attach_left_count, sql.PAIRS_WITH_LEFT_SQL),
    ("attach_right_count", q.attach_right_count, sql.PAIRS_WITH_RIGHT_SQL),
    ("attach_decade_total", q.attach_decade_total, sql.PAIRS_WITH_TOTAL_SQL),
    ("pair_frequency_spectrum", q.pair_frequency_spectrum, sql.FREQUENCY_SPECTRUM_SQL),
    ("score_pmi", q.score_pmi, sql.PMI_SQL),
    ("joint_probability", q.joint_probability, sql.JOINT_PROBABILITY_SQL),
    ("score_npmi", q.score_npmi, sql.SCORES_SQL),
    ("decade_npmi_sum", q.decade_npmi_sum, sql.NPMI_SUMS_SQL),
    ("filter_min_npmi", q.filter_min_npmi, sql.ABSOLUTE_PASS_SQL),
    ("filter_rel_npmi", q.filter_rel_npmi, sql.RELATIVE_PASS_SQL),
    ("find_collocations", q.find_collocations, sql.HEBREW_SELECTION_SQL),
    ("english_collocations", q.english_collocations, sql.ENGLISH_SELECTION_SQL),
    ("collocation_trajectories", q.collocation_trajectories, sql.TRAJECTORIES_SQL),
    ("count_job", q.count_job, sql.COUNTS_SQL),
    ("store_scores", q.store_scores, sql.SCORES_SQL),
    ("select_for_decades", q.select_for_decades, sql.SELECTED_1900_TO_1950_SQL),
    ("write_report", q.write_report, sql.HEBREW_REPORT_SQL),
    ("chained_extraction", q.chained_extraction, sql.HEBREW_SELECTION_SQL),
    ("ingest_corpus", q.ingest_corpus, sql.PARSED_NGRAMS_SQL),
    ("word_usage_change", q.word_usage_change, sql.USAGE_CHANGE_SQL),
    ("multiword_phrases", q.multiword_phrases, sql.PHRASES_SQL),
    ("measure_comparison", q.measure_comparison, sql.MEASURES_SQL),
    ("pair_bursts", q.pair_bursts, sql.PAIR_BURSTS_SQL),
    ("word_clusters", q.word_clusters, sql.WORD_CLUSTERS_SQL),
    ("similar_words", q.similar_words, sql.SIMILAR_WORDS_SQL),
    ("spelling_variants", q.spelling_variants, sql.SPELLING_VARIANTS_SQL),
    ("npmi_intervals", q.npmi_intervals, sql.NPMI_INTERVALS_SQL),
    ("pair_distances", q.pair_distances, sql.PAIR_DISTANCES_SQL),
    ("collocation_concordance", q.collocation_concordance, sql.CONCORDANCE_SQL),
    ("volume_dating", q.volume_dating, sql.VOLUME_DATING_SQL),
    ("judgements_as_of", q.judgements_as_of, sql.JUDGEMENTS_AS_OF_SQL),
    ("dedupe_replayed_records", q.dedupe_replayed_records, sql.RECORD_DELIVERIES_SQL),
]


def reference(folder, statement):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(statement).fetchdf()


def normalized(df, cols):
    out = []
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                vals.append(None)
            elif isinstance(v, float):
                vals.append(round(v, 7) + 0.0)
            elif isinstance(v, pd.Timestamp):
                vals.append(v.tz_convert(None) if v.tzinfo else v)
            elif hasattr(v, "item"):
                vals.append(v.item())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference(spark, data_root, folder_name, name, query, statement):
    folder = os.path.join(data_root, folder_name)
    got = query(spark, folder).toPandas()
    want = reference(folder, statement)
    cols = list(got.columns)
    assert normalized(got, cols) == normalized(want, cols)


def _shifted(statement, delta):
    # Thresholds moved by delta: scores within 1e-12 of a threshold may fall either way.
    return statement.replace("q.min_npmi", f"(q.min_npmi + {delta})").replace("q.min_rel_npmi", f"(q.min_rel_npmi + {delta})")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_threshold_sweep_within_tie_tolerance(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {(r["request_id"], r["decade"]): r for r in q.threshold_sweep(spark, folder).collect()}
    strict = reference(folder, _shifted(sql.THRESHOLD_SWEEP_SQL, 1e-12))
    loose = reference(folder, _shifted(sql.THRESHOLD_SWEEP_SQL, -1e-12))
    assert set(got) == set(zip(strict["request_id"], strict["decade"]))
    low = {(a, b): c for a, b, c in zip(strict["request_id"], strict["decade"], strict["selected"])}
    high = {(a, b): c for a, b, c in zip(loose["request_id"], loose["decade"], loose["selected"])}
    for key, row in got.items():
        assert low[key] <= row["selected"] <= high[key]
        assert row["absolute_only"] + row["relative_only"] + row["both"] == row["selected"]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_request_reports_within_tie_tolerance(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    key = ["request_id", "corpus", "decade", "w1", "w2"]
    got = set(map(tuple, q.request_reports(spark, folder).select(*key).collect()))
    strict = set(map(tuple, reference(folder, _shifted(sql.REQUEST_SELECTIONS_SQL, 1e-12))[key].itertuples(index=False)))
    loose = set(map(tuple, reference(folder, _shifted(sql.REQUEST_SELECTIONS_SQL, -1e-12))[key].itertuples(index=False)))
    assert strict <= got <= loose
