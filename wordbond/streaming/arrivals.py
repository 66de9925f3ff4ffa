"""How late records arrive: a report per day, kept current while records land.

A record is late when it describes a decade before the newest one seen so far. It changes
the totals of its decade, and with them the scores of all pairs stored there, so the report
also says how many pairs each day's late records bring up for rescoring.

Each micro-batch appends what it changes and reads back only what it needs: its own pairs'
sums, and the difference it makes to the number of pairs with a positive sum in each decade.
Nothing stored is rewritten. Records already seen are skipped by their ids, so repeated
deliveries and micro-batches repeated after a restart count once. A micro-batch may hold
several days, or a part of one; days are told apart by the arrival time of the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordbond.operators.counts import DECADE, PAIR
from wordbond.operators.records import RECORD_ID
from wordbond.plans.incremental import DECADE_SCHEMA, LEDGER_SCHEMA, PAIR_SUMS_SCHEMA, known_records, ledger_rows
from wordbond.plans.pipeline import clean_records
from wordbond.session import reliable_checkpoint
from wordbond.sources import generations as G

#: What each day added to a decade: records, and pairs whose sum became positive, less those whose sum ceased to be.
ARRIVED_SCHEMA = T.StructType([*DECADE_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("records", T.LongType()), T.StructField("pairs", T.LongType())])


def arrival_day(at: str) -> F.Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def add_arrivals(records: DataFrame, stopwords: DataFrame, root: str, corpora: Sequence[str] | None = None) -> None:
    """Add records (with ``ingested_at``) to the state at ``root``; those added before are skipped."""
    spark = records.sparkSession
    known = known_records(records, G.read_all(spark, root, "ledger", LEDGER_SCHEMA))
    clean = clean_records(records, stopwords, corpora, keep=["ingested_at"]).join(known, RECORD_ID, "left_anti")
    fresh = reliable_checkpoint(clean.select(*RECORD_ID, *PAIR, "occurrences", arrival_day("ingested_at").alias("day")))
    if fresh.isEmpty():
        return
    added = reliable_checkpoint(fresh.groupBy(*PAIR, "day").agg(F.sum("occurrences").cast("bigint").alias("total"), F.count(F.lit(1)).alias("records")))
    earlier = G.read_all(spark, root, "pairs", PAIR_SUMS_SCHEMA).join(added.select(*PAIR).distinct(), PAIR, "left_semi")
    earlier = earlier.groupBy(*PAIR).agg(F.sum("total").cast("bigint").alias("total"))
    # A pair has one row for each day of the batch, and one for all before it, which comes first.
    steps = added.unionByName(earlier, allowMissingColumns=True)
    after = F.sum("total").over(Window.partitionBy(*PAIR).orderBy(F.asc_nulls_first("day")))
    steps = steps.select(*DECADE, "day", "records", "total", after.alias("after")).where("day is not null")
    gained = (F.col("after") > 0).cast("int") - (F.col("after") - F.col("total") > 0).cast("int")
    arrived = steps.groupBy(*DECADE, "day").agg(F.sum("records").alias("records"), F.sum(gained).cast("bigint").alias("pairs"))
    growing = {"pairs": added.select(*PAIR_SUMS_SCHEMA.names), "arrived": arrived, "ledger": ledger_rows(fresh)}
    G.write_generation(root, spark.createDataFrame([], DECADE_SCHEMA), {}, growing)


def start_arrivals(records: DataFrame, stopwords: DataFrame, root: str, checkpoint_location: str, corpora: Sequence[str] | None = None) -> StreamingQuery:
    """Start adding a stream of records to the state at ``root``; stops when all that has landed is added.

    A restart with the same ``root`` and ``checkpoint_location`` goes on where the last run stopped.
    """
    handle = lambda batch, _: add_arrivals(batch, stopwords, root, corpora)
    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()


def lag_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per corpus and day with records: how many were late, and what has to be rescored for them.

    Returns ``corpus, batch_day, newest_decade, records, late_records, late_decades,
    pairs_to_rescore``. Reads one stored row per decade and day, not the pairs.
    """
    arrived = G.read_all(spark, root, "arrived", ARRIVED_SCHEMA)
    days = arrived.groupBy(*DECADE, "day").agg(F.sum("records").alias("records"), F.sum("pairs").alias("pairs"))
    newest = F.max("decade").over(Window.partitionBy("corpus").orderBy("day"))
    stored = F.sum("pairs").over(Window.partitionBy(*DECADE).orderBy("day"))
    days = days.select("corpus", F.col("day").alias("batch_day"), "decade", "records", newest.alias("newest_decade"), stored.alias("stored"))
    late = F.col("decade") < F.col("newest_decade")
    of_late = lambda value: F.sum(F.when(late, value).otherwise(0)).cast("bigint")
    return days.groupBy("corpus", "batch_day", "newest_decade").agg(
        F.sum("records").cast("bigint").alias("records"),
        of_late(F.col("records")).alias("late_records"),
        F.count_if(late).alias("late_decades"),
        of_late(F.col("stored")).alias("pairs_to_rescore"),
    )
