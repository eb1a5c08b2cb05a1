"""Transcript sentiment: split, vocabulary, binary bag of words, multinomial
naive Bayes (fitted with aggregates), prediction and evaluation."""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstack.functions.labels import NEGATIVE, POSITIVE, binary_label
from vidstack.functions.text import ENGLISH_STOP_WORDS, distinct_content_tokens, distinct_tokens
from vidstack.operators.ranking import dense_codes
from vidstack.session import scratch_path

NEUTRAL = "Neutral"
_HASH_RANGE = 1 << 40


def split_fraction(key: str, seed: int):
    """A uniform number in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_HASH_RANGE)) / F.lit(float(_HASH_RANGE))


def train_test_split(df: DataFrame, key: str = "doc_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'test'; a row keeps its side whatever else changes."""
    return df.withColumn("split", F.when(split_fraction(key, seed) < test, "test").otherwise("train"))


def documents(labelled: DataFrame) -> DataFrame:
    """Rows with a transcript (an empty one is a document without terms)."""
    return labelled.where(F.col("transcript").isNotNull())


def doc_terms(docs: DataFrame, key: str, stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
              text: str = "transcript") -> DataFrame:
    """(key, term) for every distinct content term of each document; ``key`` is unique."""
    return docs.select(key, F.explode(distinct_content_tokens(text, stop_words)).alias("term"))


def term_counts(docs: DataFrame, stop_words: frozenset[str] = ENGLISH_STOP_WORDS, *groups: str) -> DataFrame:
    """For every content term (and ``groups``) its documents: ``df``, of which ``n0`` and ``n1`` have label 0 and 1.

    Terms are made distinct inside each document, so the map side adds them up
    and only counts are shuffled, never (document, term) pairs.
    """
    return doc_terms(docs.select(F.struct("label", *groups).alias("of"), "transcript"), "of", stop_words).groupBy(
        "term", *(f"of.{name}" for name in groups)).agg(
        F.count("*").alias("df"), *(F.count_if(F.col("of.label") == c).alias(f"n{c}") for c in (0, 1)))


def fit_vocabulary(docs: DataFrame, min_df: int = 188, max_df: float = 0.95,
                   stop_words: frozenset[str] = ENGLISH_STOP_WORDS, counts: DataFrame | None = None) -> DataFrame:
    """Terms with min_df <= document frequency <= max_df x documents, indexed
    by code-point order.  ``counts`` may pass precomputed :func:`term_counts`."""
    counts = term_counts(docs, stop_words) if counts is None else counts
    kept = counts.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * docs.count()))).select("term", "df")
    indexed = dense_codes(kept.select("term"), "term", code_col="index")
    return kept.join(indexed, "term", "inner").select("term", "df", F.col("index").cast("int").alias("index"))


def bag_of_words(docs: DataFrame, vocabulary: DataFrame, key: str,
                 stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Binary term presence: (key, term) for known terms present in a document."""
    return doc_terms(docs, key, stop_words).join(vocabulary.select("term"), "term", "inner").select(key, "term")


def naive_bayes_fit(train: DataFrame, vocabulary: DataFrame, alpha: float = 1.0,
                    stop_words: frozenset[str] = ENGLISH_STOP_WORDS, counts: DataFrame | None = None) -> DataFrame:
    """Log priors (term NULL) and smoothed log term probabilities per label.

    Priors are the empirical class shares; term weights use Laplace
    smoothing over binary presence counts.
    """
    counts = term_counts(train, stop_words) if counts is None else counts
    known = counts.join(vocabulary.select("term"), "term")
    totals = known.agg(F.count("*").alias("terms"), *(F.coalesce(F.sum(f"n{c}"), F.lit(0)).alias(f"n{c}") for c in (0, 1))).first()
    weights = known.select("term", F.explode(F.array(*(F.struct(F.lit(c).alias("label"), F.log(
        (F.col(f"n{c}") + alpha) / (totals[f"n{c}"] + alpha * totals["terms"])).alias("log_value")) for c in (0, 1)))).alias("of"))
    class_n = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_all = sum(class_n.values())
    priors = train.sparkSession.createDataFrame(
        [(c, None, float("-inf") if class_n.get(c, 0) == 0 else math.log(class_n[c] / n_all))
         for c in (0, 1)], "label int, term string, log_value double")
    return weights.select("of.label", "term", "of.log_value").unionByName(priors)


# Models of at most so many terms are sent to all tasks, as some 20 MB; larger ones are joined.
MOST_TERMS = 200_000
# Weights are added as whole numbers of this size, so that equal texts get equal scores in whatever order terms come.
UNIT = 2.0 ** -40
# Scores that differ by less are equal.
TIE = 1e-9


def predict_scores(docs: DataFrame, params: DataFrame, key: str, stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
                   text: str = "transcript", most_terms: int = MOST_TERMS) -> DataFrame:
    """Documents with ``log_odds`` = score(1) - score(0) and ``prediction``; ``key`` is unique.

    Each row looks its own terms up in the model, so no document and no term is
    shuffled, unless the model has more than ``most_terms`` terms.
    """
    priors = {r["label"]: r["log_value"] for r in params.where(F.col("term").isNull()).collect()}
    weights = (params.where(F.col("term").isNotNull()).groupBy("term").agg(F.round(F.sum(
        F.when(F.col("label") == 1, F.col("log_value")).otherwise(-F.col("log_value"))) / UNIT).cast("bigint").alias("weight")))
    known = weights.limit(most_terms + 1).collect()
    if len(known) > most_terms:
        sums = doc_terms(docs, key, stop_words, text).join(weights, "term").groupBy(key).agg(F.sum("weight").alias("_sum"))
        scored = docs.join(sums, key, "left")
    elif known:
        find = CountVectorizerModel.from_vocabulary([row["term"] for row in known], inputCol="_tokens", outputCol="_found", binary=True)
        table = F.split(F.lit(",".join(str(row["weight"]) for row in known)), ",").cast("array<bigint>")
        found = find.transform(docs.withColumn("_tokens", F.coalesce(distinct_tokens(text), F.array().cast("array<string>"))))
        scored = found.withColumn("_sum", F.aggregate(F.unwrap_udt("_found")["indices"], F.lit(0).cast("bigint"),
                                                      lambda total, at: total + F.get(table, at))).drop("_tokens", "_found")
    else:
        scored = docs.withColumn("_sum", F.lit(0))
    prior = priors.get(1, float("-inf")) - priors.get(0, float("-inf"))
    odds = F.lit(prior) + F.coalesce("_sum", F.lit(0)) * UNIT
    return scored.withColumn("log_odds", odds).drop("_sum").withColumn(
        "prediction", ((F.col("log_odds") > 0) & ~F.isnan("log_odds")).cast("int"))


def naive_bayes_predict(docs: DataFrame, params: DataFrame, key: str = "doc_id") -> DataFrame:
    return predict_scores(docs, params, key).select(key, "label", "prediction", "log_odds")


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts for all four (label, prediction) pairs, zero-filled."""
    aggs = [F.count_if((F.col("label") == t) & (F.col("prediction") == p)).alias(f"n{t}{p}")
            for t in (0, 1) for p in (0, 1)]
    row = pred.agg(*aggs)
    cells = [F.struct(F.lit(t).alias("label"), F.lit(p).alias("prediction"), F.col(f"n{t}{p}").alias("rows"))
             for t in (0, 1) for p in (0, 1)]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def classification_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of class 1; 0 on an empty denominator."""
    return pred.agg(*_evaluation())


def _evaluation() -> list[Column]:
    predicted, positive, rows = F.count_if(F.col("prediction") == 1), F.count_if(F.col("label") == 1), F.count("*")
    right = F.count_if((F.col("label") == 1) & (F.col("prediction") == 1))
    hits = F.count_if(F.col("label") == F.col("prediction"))
    return [rows.alias("rows"), *(F.when(of > 0, count / of).otherwise(0.0).alias(name) for name, count, of in (
        ("accuracy", hits, rows), ("precision", right, predicted), ("recall", right, positive)))]


def cross_validate(docs: DataFrame, bounds: list[int], folds: int = 5, max_df: float = 0.95,
                   stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """How well models with each lower bound of document frequency predict rows they weren't fitted on.

    A row's fold is ``doc_id`` modulo ``folds``.  Returns ``min_df``, the
    evaluation over all folds, and ``chosen``: the most accurate bound, the
    smallest on ties.

    Terms are counted once for all models: a fold's model sees the total less
    its own fold.  A term's weight depends on the fold alone; a bound only
    decides which terms count and a constant for each of them.  So one pass over
    the documents scores them with every model.
    """
    spark = docs.sparkSession
    dealt = docs.withColumn("fold", F.pmod("doc_id", F.lit(folds)).cast("int"))
    own = {(row["fold"], row["label"]): row["count"] for row in dealt.groupBy("fold", "label").count().collect()}
    rows = {(fold, c): sum(n for (of, label), n in own.items() if of != fold and label == c) for fold in range(folds) for c in (0, 1)}
    of_fold = [F.struct(F.lit(fold).alias("fold"), *((F.sum(f"n{c}") - F.coalesce(F.sum(F.when(F.col("fold") == fold, F.col(f"n{c}"))), F.lit(0)))
                                                     .alias(f"n{c}") for c in (0, 1))) for fold in range(folds)]
    most = F.create_map(*(F.lit(x) for fold in range(folds) for x in (fold, max_df * (rows[fold, 0] + rows[fold, 1]))))
    df = F.col("n0") + F.col("n1")
    seen = (term_counts(dealt, stop_words, "fold").groupBy("term").agg(F.array(*of_fold).alias("of"))
            .select("term", F.explode("of").alias("of")).select("term", "of.*")
            .where((df >= min(bounds)) & (df <= most[F.col("fold")])))
    weights = seen.select("term", "fold", df.alias("df"), "n0", "n1", F.round(F.log(
        (F.col("n1") + 1) / (F.col("n0") + 1)) / UNIT).cast("bigint").alias("weight"))
    path = scratch_path(spark, "fold-weights")
    weights.write.parquet(path)
    weights = spark.read.schema(weights.schema).parquet(path)
    sums = {row["fold"]: row for row in weights.groupBy("fold").agg(*(
        F.coalesce(F.sum(F.when(F.col("df") >= bound, value)), F.lit(0)).alias(f"{name}{bound}")
        for bound in bounds for name, value in (("terms", F.lit(1)), ("n0", F.col("n0")), ("n1", F.col("n1"))))).collect()}

    def constants(bound: int) -> list[tuple[int, float, float]]:
        """For each fold the difference of the priors, and what every known term adds besides its weight."""
        found = []
        for fold in range(folds):
            none, positive = rows[fold, 0], rows[fold, 1]
            prior = (math.log(positive / none) if none and positive else math.inf if positive else -math.inf)
            total = sums.get(fold)
            each = math.log((total[f"n0{bound}"] + total[f"terms{bound}"]) / (total[f"n1{bound}"] + total[f"terms{bound}"])
                            ) if total and total[f"terms{bound}"] else 0.0
            found.append((fold, prior, each))
        return found

    # The planner broadcasts the weights if they are small; a document's terms are then added up where it is.
    known = doc_terms(dealt.select(F.struct("doc_id", "fold").alias("of"), "transcript"), "of", stop_words).select("of.*", "term")
    scores = known.join(weights, ["fold", "term"]).groupBy("doc_id").agg(*(
        F.sum(F.when(F.col("df") >= bound, value)).alias(f"{name}{bound}")
        for bound in bounds for name, value in (("weight", F.col("weight")), ("known", F.lit(1)))))
    scored = dealt.select("doc_id", "fold", "label").join(scores, "doc_id", "left")
    results = []
    for bound in bounds:
        prior, each = (F.create_map(*(F.lit(x) for row in constants(bound) for x in (row[0], row[i])))[F.col("fold")] for i in (1, 2))
        odds = prior + F.coalesce(f"weight{bound}", F.lit(0)) * UNIT + F.coalesce(f"known{bound}", F.lit(0)) * each
        results.append(F.struct(F.lit(bound).alias("min_df"), (odds >= TIE).cast("int").alias("prediction")))
    predicted = scored.select("label", F.explode(F.array(*results)).alias("of")).select("label", "of.*")
    metrics = predicted.groupBy("min_df").agg(*_evaluation())
    # As many rows as bounds.
    best = Window.orderBy(F.desc("accuracy"), "min_df")
    empty = spark.createDataFrame([(bound,) for bound in bounds], "min_df int")
    return (empty.join(metrics, "min_df", "left").select(
        "min_df", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("rows", "accuracy", "precision", "recall")))
        .withColumn("chosen", F.row_number().over(best) == 1))


def pending_sentiment(videos: DataFrame) -> DataFrame:
    """Unrated videos with transcript text (blank text counts as text)."""
    return videos.where(F.col("sentiment_rating").isNull() & F.col("transcript").isNotNull()
                        & (F.col("transcript") != "")).select("video_id", "transcript")


def score_sentiment(videos: DataFrame, params: DataFrame) -> DataFrame:
    scored = predict_scores(pending_sentiment(videos), params, "video_id")
    return scored.select("video_id", binary_label("prediction", POSITIVE, NEGATIVE).alias("sentiment_rating"))


def sentiment_three_way(videos: DataFrame, params: DataFrame, margin: float = 1.0) -> DataFrame:
    texts = videos.where(F.col("transcript").isNotNull() & (F.col("transcript") != "")).select(
        "video_id", "transcript")
    return predict_scores(texts, params, "video_id").select("video_id", "log_odds", sentiment(margin).alias("sentiment"))


def sentiment(margin: float) -> Column:
    """Positive, Negative, or Neutral where ``log_odds`` is within the margin."""
    return (F.when(F.col("log_odds") > margin, POSITIVE).when(F.col("log_odds") < -margin, NEGATIVE)
            .otherwise(NEUTRAL))


def classify_texts(texts: DataFrame, params: DataFrame, key: str, text: str = "text", margin: float = 1.0) -> DataFrame:
    """The rows of ``texts`` that have one (blanks count), with ``log_odds`` and ``sentiment``; ``key`` is unique."""
    present = texts.where(F.col(text).isNotNull() & (F.col(text) != ""))
    return predict_scores(present, params, key, text=text).withColumn("sentiment", sentiment(margin))
