"""Small input tables that tests build."""


def make_records(spark, lines, corpus="c", source="test-shard"):
    """Record rows from raw lines, one record id per line."""
    rows = [(source, i, corpus, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "src_file string, rec_key bigint, corpus string, line string")


def make_stopwords(spark, words, corpus="c"):
    return spark.createDataFrame([(corpus, w) for w in words], "corpus string, word string")
