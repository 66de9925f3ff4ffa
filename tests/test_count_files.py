"""The count step from the paths of corpus shards and stop-word files."""

import pytest
from pyspark.errors import AnalysisException

from wordbond.plans import jobs
from wordbond.sources.store import load_counts


def test_text_shards_are_counted_from_their_paths(spark, tmp_path):
    (tmp_path / "shard").write_bytes(b"Red fox\t1990\t3\nred fox\t1991\t2\nred fox\t1991\t2\nthe fox\t1990\t9\n")
    (tmp_path / "stops").write_bytes(b"the\r\nRed\n")
    jobs.count_files(spark, {"c": (f"{tmp_path}/shard", f"{tmp_path}/stops")}, f"{tmp_path}/counts", "text")
    found = load_counts(spark, f"{tmp_path}/counts").collect()
    assert [(r["decade"], r["w1"], r["w2"], r["c12"], r["n"]) for r in found] == [(1990, "red", "fox", 7, 7)]


def test_a_missing_stop_word_file_is_an_error(spark, tmp_path):
    (tmp_path / "shard").write_bytes(b"red fox\t1990\t3\n")
    with pytest.raises(AnalysisException):
        jobs.count_files(spark, {"c": (f"{tmp_path}/shard", f"{tmp_path}/none")}, f"{tmp_path}/counts", "text")
