"""Agreement with human judgements of pairs, and thresholds learned from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.operators.ranking import global_position

PAIR = ["corpus", "decade", "w1", "w2"]

WHITESPACE = " \t\n\r\x0b\x0c"


def consensus_labels(judged_pairs: DataFrame) -> DataFrame:
    """One row per judged ``(corpus, decade, w1, w2)`` with a majority label.

    Words are lower-cased and stripped of surrounding whitespace. The label is
    true when more non-NULL judgements say true than false, false when more say
    false; ties and all-NULL pairs are left out.
    """
    votes = judged_pairs.select(
        F.lower("corpus").alias("corpus"),
        F.col("decade").cast("int").alias("decade"),
        F.lower(F.btrim("w1", F.lit(WHITESPACE))).alias("w1"),
        F.lower(F.btrim("w2", F.lit(WHITESPACE))).alias("w2"),
        "is_collocation",
    )
    tally = votes.groupBy(*PAIR).agg(
        F.sum(F.when(F.col("is_collocation"), 1).otherwise(0)).alias("_yes"),
        F.sum(F.when(~F.col("is_collocation"), 1).otherwise(0)).alias("_no"),
    )
    return tally.where(F.col("_yes") != F.col("_no")).select(*PAIR, (F.col("_yes") > F.col("_no")).alias("label"))


def judged_pairs_evaluation(labels: DataFrame, selected: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of a selection against consensus labels."""
    predicted = selected.select(*PAIR).distinct().withColumn("_pred", F.lit(True))
    joined = labels.join(predicted, PAIR, "left").withColumn("_pred", F.coalesce("_pred", F.lit(False)))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    label, pred = F.col("label"), F.col("_pred")
    stats = joined.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("labelled"),
        count_if(label & pred).alias("tp"),
        count_if(~label & pred).alias("fp"),
        count_if(label & ~pred).alias("fn"),
        count_if(~label & ~pred).alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return stats.select(
        "corpus",
        F.col("labelled").cast("bigint"),
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def learn_npmi_threshold(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Per corpus, the absolute NPMI threshold with the best F1 against the labels.

    Candidates are the examples' distinct scores; at candidate ``t`` a pair is
    predicted positive when ``npmi >= t``. Ties in F1 go to the larger ``t``.

    The sweep is one sort: examples ordered by score descending get a rank among
    all examples and a rank among negatives (or positives); at the last example
    of each score the ranks give the predicted positives and true positives
    directly. No window spans a whole corpus and no candidate is paired with
    every example.
    """
    examples = labels.join(scores.select(*PAIR, "npmi"), PAIR).select("corpus", "w1", "w2", "decade", "npmi", "label")
    order = [F.col("npmi").desc(), F.col("decade"), F.col("w1"), F.col("w2")]
    ranked = global_position(examples, ["corpus"], order, "_all")
    ranked = global_position(ranked, ["corpus", "label"], order, "_same")
    totals = examples.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(F.when(F.col("label"), 1).otherwise(0)).cast("bigint").alias("positives"),
    )
    tp_so_far = F.when(F.col("label"), F.col("_same")).otherwise(F.col("_all") - F.col("_same"))
    at_row = ranked.select("corpus", "npmi", "_all", tp_so_far.alias("_tp"))
    at_score = at_row.groupBy("corpus", "npmi").agg(F.max_by(F.struct("_all", "_tp"), "_all").alias("_last"))
    scored = at_score.join(totals, "corpus").select(
        "corpus",
        "npmi",
        "examples",
        "positives",
        F.col("_last._tp").alias("tp"),
        (F.col("_last._all") - F.col("_last._tp")).alias("fp"),
    )
    f1 = (2 * F.col("tp")) / (2 * F.col("tp") + F.col("fp") + (F.col("positives") - F.col("tp")))
    best = scored.withColumn("f1", f1.cast("double")).groupBy("corpus", "examples", "positives").agg(
        F.max_by(F.struct("f1", "npmi"), F.struct("f1", "npmi")).alias("_best")
    )
    return best.where(F.col("positives") > 0).select(
        "corpus",
        F.col("_best.npmi").alias("min_npmi"),
        F.col("_best.f1").alias("f1"),
        F.col("examples").cast("bigint"),
        F.col("positives").cast("bigint"),
    )


#: Values closer together than this count as equal.
TIE = 1e-7


def association_measures(scores: DataFrame) -> dict[str, Column]:
    """The measures that are compared, by name, from a pair's counts and scores."""
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    # Observed and expected counts of: both words, only the first, only the second, neither.
    cells = [
        (c12, c1 * c2 / n),
        (c1 - c12, c1 * (n - c2) / n),
        (c2 - c12, (n - c1) * c2 / n),
        (n - c1 - c2 + c12, (n - c1) * (n - c2) / n),
    ]
    parts = [F.when(seen != 0, seen * F.ln(seen / expected)).otherwise(F.lit(0.0)) for seen, expected in cells]
    return {
        "pmi": scores["pmi"],
        "npmi": scores["npmi"],
        "t_score": (c12 - c1 * c2 / n) / F.sqrt(c12),
        "dice": 2 * c12 / (c1 + c2),
        "log_likelihood": 2 * (parts[0] + parts[1] + parts[2] + parts[3]),
    }


def measure_comparison(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """How well each association measure ranks judged collocations above the other judged pairs.

    ``auc`` is the share of couples of a positive and a negative example in which the
    positive has the higher value, ties counting half; NULL if a label is missing. Every
    positive asks twice how many negatives lie below it, once with and once without its
    ties. One sort answers all of them, so no couple is ever formed.
    """
    measures = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in association_measures(scores).items()]))
    examples = labels.join(scores.select(*PAIR, measures.alias("_m")), PAIR).select("corpus", "_m.*", "label")
    place = lambda value, kind: F.struct(value.alias("at"), F.lit(kind).alias("kind"))
    # At the same place the question with ties comes before the negatives, the one without comes after.
    value = F.col("value")
    places = F.when(F.col("label"), F.array(place(value + TIE, 0), place(value - TIE, 2))).otherwise(F.array(place(value, 1)))
    events = examples.select("corpus", "measure", F.inline(places)).withColumn("_asks", F.col("kind") != 1)
    order = [F.col("at"), F.col("kind")]
    ranked = global_position(events, ["corpus", "measure"], order, "_all")
    ranked = global_position(ranked, ["corpus", "measure", "_asks"], order, "_same")
    sums = ranked.groupBy("corpus", "measure").agg(
        F.count_if(F.col("kind") == 0).alias("positives"),
        F.count_if(F.col("kind") == 1).alias("negatives"),
        F.sum(F.when(F.col("_asks"), F.col("_all") - F.col("_same"))).alias("_below"),
    )
    couples = F.col("positives").cast("double") * F.col("negatives")
    return sums.select("corpus", "measure", "positives", "negatives", F.when(couples > 0, F.col("_below") / (2 * couples)).alias("auc"))


FEATURES = ["log_c12", "log_c1", "log_c2", "log_n", "pmi", "npmi", "rel_npmi_scaled"]


def pair_features(shares: DataFrame) -> DataFrame:
    """Numeric features of every scored pair for a collocation classifier."""
    return shares.select(
        *PAIR,
        F.log1p(F.col("c12").cast("double")).alias("log_c12"),
        F.log1p(F.col("c1").cast("double")).alias("log_c1"),
        F.log1p(F.col("c2").cast("double")).alias("log_c2"),
        F.log1p(F.col("n").cast("double")).alias("log_n"),
        F.col("pmi"),
        F.col("npmi"),
        F.coalesce(F.col("rel_npmi") * F.col("n").cast("double") / F.lit(1e6), F.lit(0.0)).alias("rel_npmi_scaled"),
    )


def train_collocation_classifier(labels: DataFrame, features: DataFrame, max_iter: int = 100):
    """Fit a logistic-regression pipeline on labelled pairs; returns the fitted model.

    Unscored labelled pairs are left out of training. The model is an ordinary
    Spark ML ``PipelineModel`` that can be saved and applied to any scored pairs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    training = features.join(labels, PAIR).withColumn("target", F.col("label").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="target", maxIter=max_iter, regParam=0.01),
        ]
    )
    return pipeline.fit(training)


def classify_pairs(model, features: DataFrame) -> DataFrame:
    """Apply a fitted classifier: probability that each pair is a collocation."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        *PAIR,
        "npmi",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("is_collocation"),
    )
