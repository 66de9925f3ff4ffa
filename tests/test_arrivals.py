"""The report on late records: the same after a restart, with other batches and with repeated deliveries."""

import datetime

from made_tables import make_stopwords

from wordbond.sources.corpus import RECORD_SCHEMA
from wordbond.streaming import arrivals, collocations

#: Invented records by day: id and line.
DAYS = [
    [(0, "a b\t1990\t3"), (1, "a b\t1950\t2"), (2, "stop b\t1950\t2"), (3, "broken")],
    [(4, "a b\t1951\t-2"), (5, "c d\t1955\t0"), (6, "e f\t1955\t1"), (0, "a b\t1990\t3")],
    [(7, "a b\t2003\t1"), (8, "a b\t1958\t4")],
    [(9, "g h\t2001\t1")],
]
#: newest decade, records, late records, late decades, pairs to rescore
WANT = [(1990, 2, 1, 1, 1), (1990, 3, 3, 1, 1), (2000, 2, 1, 1, 2), (2000, 1, 0, 0, 0)]


def _land(spark, folder, days):
    for d in days:
        at = datetime.datetime(2026, 3, 1 + d, 23, 59, tzinfo=datetime.timezone.utc)
        rows = [("s", key, "c", line, datetime.datetime(2026, 3, 1, 23, 59, tzinfo=datetime.timezone.utc) if key == 0 else at) for key, line in DAYS[d]]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/day={d}")


def _report(spark, root):
    rows = sorted(arrivals.lag_report(spark, root).collect(), key=lambda r: r["batch_day"])
    return [tuple(r)[2:] for r in rows]


def test_report_goes_on_after_a_stop(spark, tmp_path):
    root, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    stops = make_stopwords(spark, ["stop"])

    def run(files):
        stream = collocations.record_stream(spark, f"{landing}/*", max_files_per_trigger=files)
        collocations.run_until_caught_up(arrivals.start_arrivals(stream, stops, root, str(tmp_path / "checkpoint")))

    _land(spark, landing, [0, 1])
    run(1)
    assert _report(spark, root) == WANT[:2]
    _land(spark, landing, [2, 3])
    run(5)
    assert _report(spark, root) == WANT
    # A micro-batch that is repeated because its end was not recorded adds nothing.
    arrivals.add_arrivals(spark.read.schema(RECORD_SCHEMA).parquet(f"{landing}/*"), stops, root)
    assert _report(spark, root) == WANT


def test_all_days_at_once(spark, tmp_path):
    _land(spark, str(tmp_path / "landing"), [0, 1, 2, 3])
    arrivals.add_arrivals(spark.read.schema(RECORD_SCHEMA).parquet(str(tmp_path / "landing/*")), make_stopwords(spark, ["stop"]), str(tmp_path / "state"))
    assert _report(spark, str(tmp_path / "state")) == WANT
