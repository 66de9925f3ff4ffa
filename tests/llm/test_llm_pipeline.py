"""The corpus pipeline from documents to token ids."""

import os

import corpus_pipeline


def test_every_stage_keeps_columns_and_decides(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, sizes = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = str(tmp_path / str(number))
        stage(spark, docs, small_dir).write.parquet(out)
        docs = spark.read.parquet(out)
        sizes.append(docs.count())
        assert docs.columns == (columns if number < 4 else ["doc_id", "n_tokens", "token_ids"])
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[3] > 0.5 * sizes[0]


def test_odd_rows_pass_through(spark, small_dir):
    rows = [(None, None, None), (1, None, 3), (1, None, 3), (2, "", 0), (3, "a b", 3), (None, "c d", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    assert corpus_pipeline.keep_good_text(spark, docs, small_dir).count() == 0
    assert corpus_pipeline.cut_shared_lines(spark, docs, small_dir).where("text is null").count() == 3
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, small_dir).count() == 3
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir).count() == 6


def test_one_row_of_each_group_stays(spark, small_dir):
    """Made-up texts: unrelated ones under one id, and copies with and without an id."""
    text = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcd"}
    rows = [(1, text["a"]), (1, text["b"]), (1, text["b"]), (2, text["a"]), (None, text["b"]), (None, text["c"]), (None, text["c"]), (4, text["d"]), (3, text["d"])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), small_dir).collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in kept) == [("a", 1), ("b", 1), ("c", None), ("d", 3)]
