"""The collocation query as one lazy plan, and its reusable stages.

Stage order matters for the answer and for cost:

1. parse, fold case, bucket into decades and drop stop-word records row by row
   (all narrow), so the stop words, the most frequent words, never reach a
   shuffle;
2. drop replayed deliveries with one shuffle on the record id (even however
   skewed the words are);
3. sum pairs with a partial aggregate before the second shuffle, and
   checkpoint the pair totals;
4. attach word and decade totals by aggregate-and-join, and checkpoint the
   counts;
5. score, sum scores per decade, and select with one filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wordbond.functions.arguments import parse_threshold
from wordbond.operators.counts import pair_counts, with_marginals
from wordbond.operators.prepare import bucket_decade, fold_case, remove_stopwords, sample_corpus
from wordbond.operators.records import distinct_records, parse_ngrams
from wordbond.operators.scores import relative_npmi, score_npmi
from wordbond.operators.selection import PUBLISHED_MIN_NPMI, PUBLISHED_MIN_REL_NPMI, filter_collocations
from wordbond.session import reliable_checkpoint
from wordbond.sources.stopwords import checked_stopwords

CLEAN_COLUMNS = ["src_file", "rec_key", "corpus", "decade", "w1", "w2", "occurrences"]


def corpora_of(rows: DataFrame) -> list[str]:
    """The corpora that ``rows`` hold; only their names reach the driver."""
    return sorted(r["corpus"] for r in rows.select("corpus").where("corpus is not null").distinct().collect())


def clean_records(
    records: DataFrame,
    stopwords: DataFrame,
    corpora: Sequence[str] | None = None,
    sample_fraction: float | None = None,
    sample_seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Distinct parsed records of ``corpora`` (all in ``records`` by default), folded and without stop words.

    ``records`` has ``src_file, rec_key, corpus, line``; ``stopwords`` has
    ``corpus, word``. A corpus without a stop list is an error. With
    ``sample_fraction`` the records are first sampled as in
    :func:`wordbond.operators.prepare.sample_corpus`, on the words as parsed. Columns of
    ``records`` named in ``keep`` are added to the result.
    """
    corpora = corpora_of(records) if corpora is None else list(corpora)
    stops, small = checked_stopwords(stopwords, corpora)
    parsed = parse_ngrams(records.where(records["corpus"].isin(corpora)), deduplicate=False, keep=keep)
    if sample_fraction is not None:
        parsed = sample_corpus(parsed, sample_fraction, sample_seed)
    prepared = bucket_decade(fold_case(parsed))
    kept = remove_stopwords(prepared, stops, broadcast=small)
    return distinct_records(kept).select(*CLEAN_COLUMNS, *keep)


def counts_from_clean(clean: DataFrame, materialize: bool = True) -> DataFrame:
    """Counts table (``c12, c1, c2, n`` per pair) from clean records.

    The pair totals are checkpointed to the shared checkpoint folder: they feed three
    aggregates and three joins, and are computed once. A lost executor never sends work
    back to the corpus scan. With ``materialize`` the counts table is checkpointed too,
    since it feeds both the decade score sums and the scored rows.
    """
    counts = with_marginals(reliable_checkpoint(pair_counts(clean)))
    return reliable_checkpoint(counts) if materialize else counts


def collocations_from_scores(scores: DataFrame, min_npmi: float, min_rel_npmi: float) -> DataFrame:
    """Selected pairs (``corpus, decade, w1, w2, npmi``) from a scores table."""
    return filter_collocations(relative_npmi(scores), min_npmi, min_rel_npmi)


def find_collocations(
    records: DataFrame,
    stopwords: DataFrame,
    corpora: Sequence[str] = ("heb",),
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
    sample_fraction: float | None = None,
) -> DataFrame:
    """The whole query: corpus records and stop lists to the selected pairs per decade.

    A pair is selected when ``npmi >= min_npmi`` or its share of the decade's
    NPMI sum is at least ``min_rel_npmi``. Thresholds are checked before any data
    is read.
    """
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    clean = clean_records(records, stopwords, corpora, sample_fraction)
    return collocations_from_scores(score_npmi(counts_from_clean(clean)), low, rel)


def collocations_from_ngrams(
    ngrams: DataFrame,
    stopwords: DataFrame,
    corpora: Sequence[str],
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
) -> DataFrame:
    """The query over ready 2-gram rows (``corpus, year, w1, w2, occurrences``).

    Used for corpora derived from raw text. A pair may have any number of rows; they are
    summed per decade only, so pairs are not shuffled by year before. Every corpus in
    ``corpora`` needs a list.
    """
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    stops, small = checked_stopwords(stopwords, list(corpora))
    ngrams = ngrams.where(ngrams["corpus"].isin(list(corpora)))
    clean = remove_stopwords(bucket_decade(fold_case(ngrams)), stops, broadcast=small)
    return collocations_from_scores(score_npmi(counts_from_clean(clean)), low, rel)
