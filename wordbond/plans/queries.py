"""Runnable queries over a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` (``gram_records``, ``stop_lists``, ``volumes``,
``judged_pairs``, ``run_requests``; one ``<name>.parquet`` each) and returns a
DataFrame. Queries that write stored tables or reports put them in a new folder
under the session's shared checkpoint folder, which outlives the call so the
returned DataFrame can still be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions.columns import decade_of
from wordbond.operators import analysis, approx, books, bursts, clusters, company, counts, distances, history, judgements, prepare, records, requests, resampling, scores, selection, similarity
from wordbond.plans import incremental, jobs, pipeline
from wordbond.session import reliable_checkpoint, scratch_path
from wordbond.sources.corpus import read_records
from wordbond.sources.stopwords import checked_stopwords, load_stopwords
from wordbond.sources.store import load_counts, load_scores, save_counts, save_scores


def _records(spark: SparkSession, d: str) -> DataFrame:
    return read_records(spark, f"{d}/gram_records.parquet")


def _stopwords(spark: SparkSession, d: str) -> DataFrame:
    return load_stopwords(spark.read.parquet(f"{d}/stop_lists.parquet"))


def _clean(spark, d, corpora=None, sample_fraction=None):
    return pipeline.clean_records(_records(spark, d), _stopwords(spark, d), corpora, sample_fraction)


def _pairs(spark, d, corpora=None):
    return counts.pair_counts(_clean(spark, d, corpora))


def _counts(spark, d, corpora=None):
    return pipeline.counts_from_clean(_clean(spark, d, corpora))


def _scores(spark, d, corpora=None):
    return scores.score_npmi(_counts(spark, d, corpora))


def _shares(spark, d, corpora=None):
    return scores.relative_npmi(_scores(spark, d, corpora))


def _selected(spark, d, corpora=None):
    return selection.filter_collocations(_shares(spark, d, corpora))


def _parsed(spark, d):
    return records.parse_ngrams(_records(spark, d))


def _volumes(spark, d):
    # Copies of a volume are identical rows, so its id tells them; the body is no shuffle key.
    return spark.read.parquet(f"{d}/volumes.parquet").dropDuplicates(["volume_id"])


# --- parsing and records -----------------------------------------------------


def parse_ngrams(spark: SparkSession, d: str) -> DataFrame:
    """Typed 2-gram rows of every distinct record that parses."""
    return _parsed(spark, d)


def malformed_records(spark: SparkSession, d: str) -> DataFrame:
    """Distinct records that do not parse, with the first failing reason."""
    return records.malformed_records(_records(spark, d))


def parse_reject_summary(spark: SparkSession, d: str) -> DataFrame:
    """Rejected records per shard file and reason."""
    return records.parse_reject_summary(_records(spark, d))


def dedupe_replayed_records(spark: SparkSession, d: str) -> DataFrame:
    """One row per record id with its delivery count."""
    return records.dedupe_replayed_records(_records(spark, d))


def load_stopwords_query(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (corpus, word) stop words with exact matching semantics."""
    return _stopwords(spark, d)


def fold_case(spark: SparkSession, d: str) -> DataFrame:
    return prepare.fold_case(_parsed(spark, d))


def bucket_decade(spark: SparkSession, d: str) -> DataFrame:
    return prepare.bucket_decade(_parsed(spark, d))


def sample_corpus(spark: SparkSession, d: str) -> DataFrame:
    return prepare.sample_corpus(_parsed(spark, d), 0.5, 42)


def remove_stopwords(spark: SparkSession, d: str) -> DataFrame:
    return _clean(spark, d)


def tokenize_bigrams(spark: SparkSession, d: str) -> DataFrame:
    """Adjacent token pairs per corpus and year from book text."""
    vols = _volumes(spark, d)
    return prepare.tokenize_bigrams(vols, "body", "pub_year", ["corpus"]).select(
        "corpus", "year", "w1", "w2", "occurrences"
    )


# --- counts ------------------------------------------------------------------


def pair_counts(spark: SparkSession, d: str) -> DataFrame:
    return _pairs(spark, d)


def left_counts(spark: SparkSession, d: str) -> DataFrame:
    return counts.left_counts(_pairs(spark, d))


def right_counts(spark: SparkSession, d: str) -> DataFrame:
    return counts.right_counts(_pairs(spark, d))


def decade_totals(spark: SparkSession, d: str) -> DataFrame:
    return counts.decade_totals(_pairs(spark, d))


def count_grouping_sets(spark: SparkSession, d: str) -> DataFrame:
    return counts.count_grouping_sets(_pairs(spark, d))


def attach_left_count(spark: SparkSession, d: str) -> DataFrame:
    return counts.attach_left_count(reliable_checkpoint(_pairs(spark, d)))


def attach_right_count(spark: SparkSession, d: str) -> DataFrame:
    return counts.attach_right_count(reliable_checkpoint(_pairs(spark, d)))


def attach_decade_total(spark: SparkSession, d: str) -> DataFrame:
    return counts.attach_decade_total(_pairs(spark, d))


def pair_frequency_spectrum(spark: SparkSession, d: str) -> DataFrame:
    return counts.pair_frequency_spectrum(_pairs(spark, d))


# --- scores and selection ----------------------------------------------------


def score_pmi(spark: SparkSession, d: str) -> DataFrame:
    return scores.score_pmi(_counts(spark, d))


def joint_probability(spark: SparkSession, d: str) -> DataFrame:
    return scores.joint_probability(_counts(spark, d))


def score_npmi(spark: SparkSession, d: str) -> DataFrame:
    return _scores(spark, d)


def decade_npmi_sum(spark: SparkSession, d: str) -> DataFrame:
    return scores.decade_npmi_sum(_scores(spark, d))


def relative_npmi(spark: SparkSession, d: str) -> DataFrame:
    return _shares(spark, d)


def filter_min_npmi(spark: SparkSession, d: str) -> DataFrame:
    return selection.filter_min_npmi(_scores(spark, d), 0.5)


def filter_rel_npmi(spark: SparkSession, d: str) -> DataFrame:
    return selection.filter_rel_npmi(_shares(spark, d), 0.2)


def filter_collocations(spark: SparkSession, d: str) -> DataFrame:
    return selection.filter_collocations(_shares(spark, d), 0.5, 0.2)


def order_collocations(spark: SparkSession, d: str) -> DataFrame:
    return selection.order_collocations(_selected(spark, d))


def find_collocations(spark: SparkSession, d: str) -> DataFrame:
    """The published query: Hebrew records and stop list, thresholds 0.5 and 0.2."""
    return pipeline.find_collocations(_records(spark, d), _stopwords(spark, d), ["heb"], 0.5, 0.2)


def english_collocations(spark: SparkSession, d: str) -> DataFrame:
    """The same query on the English corpus."""
    return pipeline.find_collocations(_records(spark, d), _stopwords(spark, d), ["eng"], 0.5, 0.2)


def half_corpus_collocations(spark: SparkSession, d: str) -> DataFrame:
    """The Hebrew query on a repeatable half of the records (fraction 0.5, seed 42)."""
    return pipeline.find_collocations(_records(spark, d), _stopwords(spark, d), ["heb"], 0.5, 0.2, sample_fraction=0.5)


def volume_collocations(spark: SparkSession, d: str) -> DataFrame:
    """Collocations per corpus and decade from raw book text."""
    vols = _volumes(spark, d)
    ngrams = prepare.adjacent_pairs(vols, "body", "pub_year", ["corpus"])
    corpora = sorted(r["corpus"] for r in vols.select("corpus").distinct().collect())
    return pipeline.collocations_from_ngrams(ngrams, _stopwords(spark, d), corpora, 0.5, 0.2)


# --- stored steps ------------------------------------------------------------


def store_counts(spark: SparkSession, d: str) -> DataFrame:
    path = scratch_path(spark, "counts")
    save_counts(_counts(spark, d), path)
    return load_counts(spark, path)


def store_scores(spark: SparkSession, d: str) -> DataFrame:
    path = scratch_path(spark, "scores")
    save_scores(_scores(spark, d), path)
    return load_scores(spark, path)


def _stored_scores(spark: SparkSession, d: str) -> str:
    root = scratch_path(spark, "steps")
    jobs.count_job(_records(spark, d), _stopwords(spark, d), f"{root}/counts", None, f"{root}/rejects")
    jobs.score_job(spark, f"{root}/counts", f"{root}/scores")
    return f"{root}/scores"


def count_job(spark: SparkSession, d: str) -> DataFrame:
    root = scratch_path(spark, "count-job")
    jobs.count_job(_records(spark, d), _stopwords(spark, d), f"{root}/counts", None, f"{root}/rejects")
    return load_counts(spark, f"{root}/counts")


def score_job(spark: SparkSession, d: str) -> DataFrame:
    return load_scores(spark, _stored_scores(spark, d))


def select_job(spark: SparkSession, d: str) -> DataFrame:
    scores_path = _stored_scores(spark, d)
    return jobs.select_job(spark, scores_path, scratch_path(spark, "report"), "0.5", "0.2")


def select_for_decades(spark: SparkSession, d: str) -> DataFrame:
    return jobs.select_for_decades(spark, _stored_scores(spark, d), 1900, 1950, 0.5, 0.2)


def write_report(spark: SparkSession, d: str) -> DataFrame:
    """Report lines of the published Hebrew query, written as text and returned."""
    chosen = pipeline.find_collocations(_records(spark, d), _stopwords(spark, d), ["heb"], 0.5, 0.2)
    lines = selection.report_lines(chosen)
    lines.orderBy("position").select(F.col("line").alias("value")).write.mode("errorifexists").text(
        scratch_path(spark, "report")
    )
    return lines.select("position", "line")


def chained_extraction(spark: SparkSession, d: str) -> DataFrame:
    """The three steps chained for Hebrew with the published arguments."""
    return jobs.chained_extraction(
        spark, ["collocations", "0.5", "0.2"], _records(spark, d), _stopwords(spark, d), scratch_path(spark, "run"), ["heb"]
    )


def request_reports(spark: SparkSession, d: str) -> DataFrame:
    reqs = spark.read.parquet(f"{d}/run_requests.parquet")
    return jobs.request_reports(spark, reqs, _stored_scores(spark, d), scratch_path(spark, "requests"))


def ingest_corpus(spark: SparkSession, d: str) -> DataFrame:
    """Land all shard records into a typed table and a rejects table."""
    return incremental.ingest_corpus(_records(spark, d), scratch_path(spark, "landing"))


# --- requests, reports and analyses -------------------------------------------


def run_request_validation(spark: SparkSession, d: str) -> DataFrame:
    return requests.run_request_validation(spark.read.parquet(f"{d}/run_requests.parquet"))


def threshold_sweep(spark: SparkSession, d: str) -> DataFrame:
    checked = requests.run_request_validation(spark.read.parquet(f"{d}/run_requests.parquet"))
    return requests.threshold_sweep(_shares(spark, d), checked.where(F.col("valid")))


def decade_summary(spark: SparkSession, d: str) -> DataFrame:
    clean = _clean(spark, d)
    shares = scores.relative_npmi(scores.score_npmi(pipeline.counts_from_clean(clean)))
    return analysis.decade_summary(clean, shares, selection.filter_collocations(shares))


def top_collocations_per_decade(spark: SparkSession, d: str) -> DataFrame:
    return analysis.top_collocations_per_decade(_scores(spark, d), 20, 10)


def collocation_trajectories(spark: SparkSession, d: str) -> DataFrame:
    return analysis.collocation_trajectories(_selected(spark, d), 3)


def emerging_collocations(spark: SparkSession, d: str) -> DataFrame:
    shares = _shares(spark, d)
    return analysis.emerging_collocations(selection.filter_collocations(shares), shares)


def word_collocates(spark: SparkSession, d: str) -> DataFrame:
    """Partners of the most frequent Hebrew first word."""
    table = _counts(spark, d, ["heb"])
    word = analysis.most_frequent_first_word(table.select("corpus", "decade", "w1", "c1").distinct(), "heb")
    return analysis.word_collocates(scores.score_npmi(table), "heb", word)


def word_usage_change(spark: SparkSession, d: str) -> DataFrame:
    """How alike each word's partners are from one decade to the next."""
    return company.word_usage_change(_scores(spark, d))


def multiword_phrases(spark: SparkSession, d: str) -> DataFrame:
    """Longer fixed phrases of the books: runs of neighbouring collocations."""
    return company.multiword_phrases(_volumes(spark, d), volume_collocations(spark, d))


def pair_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Spans of decades in which a pair was used about twice as often as usual."""
    return bursts.pair_bursts(_counts(spark, d))


def word_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Clusters of words that collocations link across the decades."""
    return clusters.word_clusters(_selected(spark, d))


def similar_words(spark: SparkSession, d: str) -> DataFrame:
    """A thesaurus: words of a corpus with like partners."""
    return similarity.similar_words(_scores(spark, d))


def spelling_variants(spark: SparkSession, d: str) -> DataFrame:
    """Words one letter apart with like partners, to be merged as spellings of one."""
    return similarity.spelling_variants(_scores(spark, d))


def npmi_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Every pair's NPMI with its range over twenty resampled corpora."""
    return resampling.npmi_intervals(_clean(spark, d))


def pair_distances(spark: SparkSession, d: str) -> DataFrame:
    """How far apart the words of a pair stand in the books, up to five places."""
    vols = _volumes(spark, d)
    stops, small = checked_stopwords(_stopwords(spark, d), pipeline.corpora_of(vols))
    return distances.pair_distances(vols, stops, 5, small)


def collocation_concordance(spark: SparkSession, d: str) -> DataFrame:
    """Every place in the books where one of their collocations occurs, in its context."""
    vols = _volumes(spark, d)
    stops, small = checked_stopwords(_stopwords(spark, d), pipeline.corpora_of(vols))
    return books.concordance(vols, volume_collocations(spark, d), stops, 5, small)


def volume_dating(spark: SparkSession, d: str) -> DataFrame:
    """Each book's most likely decade by its wording, for books with no or an implausible year."""
    return books.date_volumes(_volumes(spark, d), reliable_checkpoint(_pairs(spark, d)))


def judgements_as_of(spark: SparkSession, d: str) -> DataFrame:
    """Each judgement beside its pair's score when it was judged, and now."""
    clean = pipeline.clean_records(_records(spark, d), _stopwords(spark, d), keep=["ingested_at"])
    return history.judgements_as_of(spark.read.parquet(f"{d}/judged_pairs.parquet"), clean)


def stopword_impact(spark: SparkSession, d: str) -> DataFrame:
    prepared = prepare.bucket_decade(prepare.fold_case(_parsed(spark, d)))
    stops, small = checked_stopwords(_stopwords(spark, d), pipeline.corpora_of(_records(spark, d)))
    return analysis.stopword_impact(prepared, stops, small)


def stoplist_audit(spark: SparkSession, d: str) -> DataFrame:
    return analysis.stoplist_audit(spark.read.parquet(f"{d}/stop_lists.parquet"))


def corpus_decade_profile(spark: SparkSession, d: str) -> DataFrame:
    parsed = _parsed(spark, d).withColumn("decade", decade_of(F.col("year")))
    return analysis.corpus_decade_profile(parsed)


# --- approximate statistics ----------------------------------------------------


def approx_heavy_pairs(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_heavy_pairs(_pairs(spark, d), 0.001, 0.0005)


def approx_vocabulary_size(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_vocabulary_size(_pairs(spark, d))


def approx_npmi_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_npmi_quantiles(_scores(spark, d))


# --- human judgements ------------------------------------------------------------


def _labels(spark, d):
    return judgements.consensus_labels(spark.read.parquet(f"{d}/judged_pairs.parquet"))


def judged_pairs_evaluation(spark: SparkSession, d: str) -> DataFrame:
    return judgements.judged_pairs_evaluation(_labels(spark, d), _selected(spark, d))


def learn_npmi_threshold(spark: SparkSession, d: str) -> DataFrame:
    return judgements.learn_npmi_threshold(_labels(spark, d), _scores(spark, d))


def measure_comparison(spark: SparkSession, d: str) -> DataFrame:
    """NPMI beside other association measures, by how well they rank judged pairs."""
    return judgements.measure_comparison(_labels(spark, d), _scores(spark, d))


def collocation_classifier(spark: SparkSession, d: str) -> DataFrame:
    """Train on consensus-labelled pairs, then score every pair of both corpora."""
    features = judgements.pair_features(_shares(spark, d))
    model = judgements.train_collocation_classifier(_labels(spark, d), features)
    return judgements.classify_pairs(model, features)
