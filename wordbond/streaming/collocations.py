"""Structured Streaming: keep pair counts and collocations current as records land.

Records are read as a stream from a landing folder of Parquet files, oldest
files first. Each micro-batch is merged into a count state with
:func:`wordbond.plans.incremental.merge_new_records`:

* a ledger of applied record ids makes the merge idempotent, so a record
  delivered twice, or a micro-batch replayed after a restart, counts once;
* every decade a batch touches is recomputed from its stored pair sums plus the
  batch, however old the decade is, so late records are never dropped and no
  watermark limits how late a record may be;
* the stream's checkpoint records which files were consumed, so a stopped
  stream resumes where it stopped.

With scoring enabled, the touched decades are also rescored and reselected in
the same micro-batch (a new record changes its decade's totals, so every pair of
that decade may enter or leave the collocation set).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordbond.functions.arguments import parse_threshold
from wordbond.operators.counts import PAIR
from wordbond.operators.scores import relative_npmi, score_npmi
from wordbond.operators.selection import COLLOCATION_COLUMNS, PUBLISHED_MIN_NPMI, PUBLISHED_MIN_REL_NPMI, filter_collocations
from wordbond.plans.incremental import current_counts, merge_new_records
from wordbond.sources import generations as G
from wordbond.sources.corpus import RECORD_SCHEMA
from wordbond.sources.store import SCORES_SCHEMA

COLLOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("corpus", T.StringType()),
        T.StructField("decade", T.IntegerType()),
        T.StructField("w1", T.StringType()),
        T.StructField("w2", T.StringType()),
        T.StructField("npmi", T.DoubleType()),
    ]
)


def record_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Corpus records arriving as Parquet files in ``landing_path``, oldest first."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .option("latestFirst", "false")
        .parquet(landing_path)
    )


SYNCED_SCHEMA = T.StructType([T.StructField("count_gen", T.IntegerType())])


def _merge_batch(stopwords, corpora, state_root, score, low, rel):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_records(batch, stopwords, state_root, corpora)
        if not score:
            return
        spark = batch.sparkSession
        selection_root = f"{state_root}/selection"
        # Rescore every decade whose counts changed since the selection was last
        # brought up to date, including changes of a batch that stopped midway.
        synced = G.read_all(spark, selection_root, "synced", SYNCED_SCHEMA).agg(F.max("count_gen")).first()[0]
        count_gens = G.committed_generations(spark, state_root)
        if not count_gens or (synced is not None and synced >= count_gens[-1]):
            return
        touched = G.touched_since(spark, state_root, -1 if synced is None else synced)
        counts = current_counts(spark, state_root).join(touched, ["corpus", "decade"], "left_semi")
        scores_path = f"{state_root}/scored/batch-{batch_id}-{uuid.uuid4().hex}"
        score_npmi(counts).write.mode("errorifexists").parquet(scores_path)
        scores = spark.read.schema(SCORES_SCHEMA).parquet(scores_path)
        selected = filter_collocations(relative_npmi(scores), low, rel)
        G.write_generation(
            selection_root,
            touched,
            {"scores": scores, "collocations": selected},
            {"synced": spark.createDataFrame([(count_gens[-1],)], SYNCED_SCHEMA)},
        )

    return handle


def start_stream(
    records: DataFrame,
    stopwords: DataFrame,
    state_root: str,
    checkpoint_location: str,
    corpora: Sequence[str] | None = None,
    score: bool = False,
    min_npmi: object = PUBLISHED_MIN_NPMI,
    min_rel_npmi: object = PUBLISHED_MIN_REL_NPMI,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming merge of ``records`` (a streaming DataFrame).

    ``available_now`` processes everything that has landed and stops;
    otherwise the stream runs every ``processing_time``. Restarting with the
    same ``checkpoint_location`` and ``state_root`` resumes without loss.
    """
    low = parse_threshold(min_npmi, "min_npmi")
    rel = parse_threshold(min_rel_npmi, "min_rel_npmi")
    writer = records.writeStream.foreachBatch(_merge_batch(stopwords, corpora, state_root, score, low, rel))
    writer = writer.option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def streamed_pair_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Current pair counts (``corpus, decade, w1, w2, c12``) of a streaming state."""
    return current_counts(spark, state_root).select(*PAIR, "c12")


def streamed_collocations(spark: SparkSession, state_root: str) -> DataFrame:
    """Current collocations of a streaming state with scoring enabled."""
    return G.read_current(spark, f"{state_root}/selection", "collocations", COLLOCATIONS_SCHEMA).select(
        *COLLOCATION_COLUMNS
    )


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now stream to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
