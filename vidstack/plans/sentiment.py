"""Sentiment jobs: split, vocabulary, naive Bayes training, evaluation, scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstack.functions.text import ENGLISH_STOP_WORDS
from vidstack.operators import naive_bayes as nb
from vidstack.operators.warehouse import write_back_sentiment as write_back_op
from vidstack.session import scratch_path
from vidstack.sources import models
from vidstack.sources.tables import VIDEOS, Tables
from vidstack.sources.warehouse import Warehouse, side_table

log = logging.getLogger(__name__)

# Document-frequency bounds of the vocabulary.
MIN_DF = 188
MAX_DF = 0.95


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return nb.documents(Tables(spark, root).labelled_transcripts)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return nb.train_test_split(Tables(spark, root).labelled_transcripts).select("doc_id", "split")


def fit_vocabulary(spark: SparkSession, root: str, min_df: int = MIN_DF, max_df: float = MAX_DF) -> DataFrame:
    return nb.fit_vocabulary(_docs(spark, root), min_df=min_df, max_df=max_df)


def naive_bayes_fit(spark: SparkSession, root: str, model_dir: str | None = None,
                    min_df: int = MIN_DF, max_df: float = MAX_DF) -> DataFrame:
    """Fit on all labelled transcripts, save, and return the reloaded parameters."""
    docs = _docs(spark, root)
    vocab = nb.fit_vocabulary(docs, min_df=min_df, max_df=max_df)
    params = nb.naive_bayes_fit(docs, vocab)
    target = model_dir or scratch_path(spark, "sentiment-model")
    models.save_sentiment_model(target, vocab, params)
    return models.load_sentiment_model(spark, target)[1]


def _fitted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Labelled documents and the model parameters fitted on all of them."""
    docs = _docs(spark, root)
    counts = side_table(spark, "terms", nb.term_counts(docs))
    vocab = nb.fit_vocabulary(docs, min_df=MIN_DF, max_df=MAX_DF, counts=counts)
    return docs, side_table(spark, "parameters", nb.naive_bayes_fit(docs, vocab, counts=counts))


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    return nb.naive_bayes_predict(*_fitted(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return nb.confusion_matrix(naive_bayes_predict(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return nb.classification_metrics(naive_bayes_predict(spark, root))


def train(spark: SparkSession, root: str, model_dir: str, min_df: int = MIN_DF,
          max_df: float = MAX_DF) -> tuple[DataFrame, DataFrame]:
    """Split, fit on the training rows, evaluate on the test rows, save the model.

    Returns the one-row evaluation and the test confusion matrix (also
    written beside the model).
    """
    split = nb.train_test_split(_docs(spark, root))
    training = split.where(F.col("split") == "train").drop("split")
    testing = split.where(F.col("split") == "test").drop("split")
    counts = side_table(spark, "terms", nb.term_counts(training))
    vocab = nb.fit_vocabulary(training, min_df=min_df, max_df=max_df, counts=counts)
    models.save_sentiment_model(model_dir, vocab, nb.naive_bayes_fit(training, vocab, counts=counts))
    vocab, params = models.load_sentiment_model(spark, model_dir)
    pred = nb.naive_bayes_predict(testing, params)
    confusion = side_table(spark, "confusion", nb.confusion_matrix(pred), f"{model_dir}/test_confusion")
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                 F.count_if(F.col("split") == "test").alias("test_rows"))
    size = vocab.agg(F.count(F.lit(1)).alias("vocabulary_size"))
    metrics = nb.classification_metrics(pred).drop("rows")
    row = counts.first(), size.first(), metrics.first()
    result = spark.createDataFrame(
        [(row[0]["train_rows"], row[0]["test_rows"], row[1]["vocabulary_size"], row[2]["accuracy"],
          row[2]["precision"], row[2]["recall"])],
        "train_rows bigint, test_rows bigint, vocabulary_size bigint, accuracy double, precision double, "
        "recall double")
    return result, confusion


def train_sentiment_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    result, confusion = train(spark, root, model_dir or scratch_path(spark, "sentiment-model"))
    log.info("test confusion matrix: %s", [tuple(r) for r in confusion.collect()])
    return result


# Candidates for the vocabulary's lower document bound.
BOUNDS = [10, 20, 50, 100, 188, 200, 500, 1000]


def tune_sentiment_model(spark: SparkSession, root: str, bounds: list[int] | None = None) -> DataFrame:
    """Which lower document bound predicts best in five-fold cross-validation."""
    return nb.cross_validate(_docs(spark, root), bounds or BOUNDS)


def _trained_params(spark: SparkSession, root: str, model_dir: str | None) -> DataFrame:
    target = model_dir or scratch_path(spark, "sentiment-model")
    if model_dir is None:
        train(spark, root, target)
    return models.load_sentiment_model(spark, target)[1]


def bag_of_words(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Known-term presence of each pending transcript (vocabulary of the
    labelled transcripts)."""
    vocab = nb.fit_vocabulary(_docs(spark, root), min_df=MIN_DF, max_df=MAX_DF)
    pending = nb.pending_sentiment(Tables(spark, root).videos)
    return nb.bag_of_words(pending, vocab, "video_id")


def _merge_ratings(spark: SparkSession, root: str, labels: DataFrame, warehouse_root: str | None) -> DataFrame:
    """Merge labels into the video dimension as a new warehouse version."""
    wh = Warehouse(spark, warehouse_root or scratch_path(spark, "warehouse"))
    videos = wh.read("videos", VIDEOS) if wh.exists("videos") else Tables(spark, root).videos
    return wh.write_version("videos", write_back_op(videos, labels))


def score_sentiment(spark: SparkSession, root: str, model_dir: str | None = None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Positive / Negative for pending transcripts with the saved model; the
    labels are merged into a new version of the video dimension."""
    params = _trained_params(spark, root, model_dir)
    labels = nb.score_sentiment(Tables(spark, root).videos, params)
    _merge_ratings(spark, root, labels, warehouse_root)
    return labels


def sentiment_three_way(spark: SparkSession, root: str, margin: float = 1.0) -> DataFrame:
    _, params = _fitted(spark, root)
    return nb.sentiment_three_way(Tables(spark, root).videos, params, margin)


def write_back_sentiment(spark: SparkSession, root: str, model_dir: str | None = None,
                         warehouse_root: str | None = None) -> DataFrame:
    """Score pending transcripts and merge the labels into a new video-dimension version."""
    params = _trained_params(spark, root, model_dir)
    labels = nb.score_sentiment(Tables(spark, root).videos, params)
    return _merge_ratings(spark, root, labels, warehouse_root)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating
# what the jobs above return, for given document-frequency bounds.

_STOP_LIST = ", ".join(f"'{w}'" for w in sorted(ENGLISH_STOP_WORDS))
_TOKENS = "regexp_extract_all(lower({col}), '[\\p{{L}}\\p{{N}}_]{{2,}}')"


def _terms_sql(source: str, key: str) -> str:
    toks = _TOKENS.format(col="transcript")
    return (f"SELECT DISTINCT {key}, term FROM (SELECT {key}, unnest({toks}) AS term FROM ({source})) "
            f"WHERE term NOT IN ({_STOP_LIST})")


_DOCS = "SELECT doc_id, transcript, label FROM labelled_transcripts WHERE transcript IS NOT NULL"


def vocabulary_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return f"""
SELECT term, df, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index FROM (
  SELECT term, count(*) AS df FROM ({_terms_sql(_DOCS, 'doc_id')}) GROUP BY term)
WHERE df >= {min_df} AND df <= {max_df} * (SELECT count(*) FROM ({_DOCS}))
"""


def naive_bayes_fit_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return f"""
WITH vocab AS ({vocabulary_sql(min_df, max_df)}),
terms AS ({_terms_sql(_DOCS, 'doc_id')}),
counts AS (SELECT d.label, t.term, count(*) AS c FROM terms t JOIN vocab v ON v.term = t.term
           JOIN ({_DOCS}) d ON d.doc_id = t.doc_id GROUP BY d.label, t.term),
totals AS (SELECT label, sum(c) AS tot FROM counts GROUP BY label),
grid AS (SELECT l.label, v.term FROM vocab v CROSS JOIN (VALUES (0), (1)) l(label))
SELECT CAST(g.label AS INTEGER) AS label, g.term,
       ln((coalesce(c.c, 0) + 1) / (coalesce(t.tot, 0) + (SELECT count(*) FROM vocab))) AS log_value
FROM grid g LEFT JOIN counts c ON c.label = g.label AND c.term = g.term LEFT JOIN totals t ON t.label = g.label
UNION ALL
SELECT CAST(label AS INTEGER), CAST(NULL AS VARCHAR), ln(count(*) / (SELECT count(*) FROM ({_DOCS})))
FROM ({_DOCS}) GROUP BY label
"""


def scores_sql(source: str, key: str, min_df: int, max_df: float) -> str:
    return f"""
WITH params AS ({naive_bayes_fit_sql(min_df, max_df)}),
priors AS (SELECT max(log_value) FILTER (WHERE label = 0) AS p0, max(log_value) FILTER (WHERE label = 1) AS p1
           FROM params WHERE term IS NULL),
wide AS (SELECT term, max(log_value) FILTER (WHERE label = 0) AS w0, max(log_value) FILTER (WHERE label = 1) AS w1
         FROM params WHERE term IS NOT NULL GROUP BY term),
sums AS (SELECT t.{key}, sum(w.w0) AS s0, sum(w.w1) AS s1 FROM ({_terms_sql(source, key)}) t
         JOIN wide w ON w.term = t.term GROUP BY t.{key}),
scored AS (SELECT s.*, p1 + coalesce(x.s1, 0) AS score1, p0 + coalesce(x.s0, 0) AS score0
           FROM ({source}) s LEFT JOIN sums x ON x.{key} = s.{key}, priors)
SELECT *, score1 - score0 AS log_odds, CASE WHEN score1 > score0 THEN 1 ELSE 0 END AS prediction FROM scored
"""


def naive_bayes_predict_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return (f"SELECT doc_id, label, CAST(prediction AS INTEGER) AS prediction, log_odds "
            f"FROM ({scores_sql(_DOCS, 'doc_id', min_df, max_df)})")


def confusion_matrix_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return f"""
SELECT CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction, count(p.doc_id) AS rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN ({naive_bayes_predict_sql(min_df, max_df)}) p ON p.label = g.label AND p.prediction = g.prediction
GROUP BY g.label, g.prediction
"""


def classification_metrics_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return f"""
SELECT count(*) AS rows,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) ELSE 0.0 END AS accuracy,
  CASE WHEN count(*) FILTER (WHERE prediction = 1) > 0
       THEN count(*) FILTER (WHERE label = 1 AND prediction = 1) / count(*) FILTER (WHERE prediction = 1)
       ELSE 0.0 END AS precision,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0
       THEN count(*) FILTER (WHERE label = 1 AND prediction = 1) / count(*) FILTER (WHERE label = 1)
       ELSE 0.0 END AS recall
FROM ({naive_bayes_predict_sql(min_df, max_df)})
"""


_PENDING = ("SELECT video_id, transcript FROM videos "
            "WHERE sentiment_rating IS NULL AND transcript IS NOT NULL AND transcript <> ''")
_TEXTS = "SELECT video_id, transcript FROM videos WHERE transcript IS NOT NULL AND transcript <> ''"


def bag_of_words_sql(min_df: int = MIN_DF, max_df: float = MAX_DF) -> str:
    return (f"SELECT t.video_id, t.term FROM ({_terms_sql(_PENDING, 'video_id')}) t "
            f"JOIN ({vocabulary_sql(min_df, max_df)}) v ON v.term = t.term")


def sentiment_three_way_sql(min_df: int = MIN_DF, max_df: float = MAX_DF, margin: float = 1.0) -> str:
    return f"""
SELECT video_id, log_odds, CASE WHEN log_odds > {margin} THEN 'Positive' WHEN log_odds < -{margin} THEN 'Negative'
                               ELSE 'Neutral' END AS sentiment
FROM ({scores_sql(_TEXTS, 'video_id', min_df, max_df)})
"""


def tune_sentiment_model_sql(bounds: list[int] | None = None) -> str:
    bounds = bounds or BOUNDS
    return f"""
WITH docs AS MATERIALIZED (SELECT *, ((doc_id % 5) + 5) % 5 AS fold FROM ({_DOCS})),
terms AS MATERIALIZED ({_terms_sql('SELECT doc_id, transcript FROM docs', 'doc_id')}),
models AS (SELECT b.min_df, f.fold FROM (SELECT unnest({bounds}) AS min_df) b, range(5) f(fold)),
sizes AS (SELECT f.fold, count(d.doc_id) AS n, count(*) FILTER (WHERE label = 0) AS d0, count(*) FILTER (WHERE label = 1) AS d1
          FROM range(5) f(fold) LEFT JOIN docs d ON d.fold <> f.fold GROUP BY f.fold),
counts AS (SELECT f.fold, t.term, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1, count(*) AS df
           FROM range(5) f(fold) JOIN docs d ON d.fold <> f.fold JOIN terms t ON t.doc_id = d.doc_id GROUP BY f.fold, t.term),
vocab AS (SELECT m.min_df, c.*, count(*) OVER w AS v, sum(n0) OVER w AS t0, sum(n1) OVER w AS t1
          FROM models m JOIN counts c ON c.fold = m.fold AND c.df >= m.min_df JOIN sizes s ON s.fold = c.fold AND c.df <= 0.95 * s.n
          WINDOW w AS (PARTITION BY m.min_df, c.fold)),
sums AS (SELECT v.min_df, d.doc_id, sum(ln((n1 + 1) / (t1 + v)) - ln((n0 + 1) / (t0 + v))) AS odds
         FROM docs d JOIN terms t ON t.doc_id = d.doc_id JOIN vocab v ON v.fold = d.fold AND v.term = t.term GROUP BY ALL),
predicted AS (SELECT m.min_df, d.label, CASE WHEN d1 = 0 THEN 0 WHEN d0 = 0 THEN 1
                WHEN coalesce(s.odds, 0) + ln(d1 / d0) >= 1e-9 THEN 1 ELSE 0 END AS prediction
              FROM docs d JOIN models m ON m.fold = d.fold JOIN sizes z ON z.fold = d.fold
              LEFT JOIN sums s ON s.min_df = m.min_df AND s.doc_id = d.doc_id)
SELECT CAST(min_df AS INTEGER) AS min_df, count(*) AS rows, count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy,
       coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1) / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0) AS precision,
       coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS recall,
       row_number() OVER (ORDER BY count(*) FILTER (WHERE label = prediction) DESC, min_df) = 1 AS chosen
FROM predicted GROUP BY min_df
"""


TUNE_SENTIMENT_MODEL_SQL = tune_sentiment_model_sql()
FIT_VOCABULARY_SQL = vocabulary_sql()
NAIVE_BAYES_FIT_SQL = naive_bayes_fit_sql()
NAIVE_BAYES_PREDICT_SQL = naive_bayes_predict_sql()
CONFUSION_MATRIX_SQL = confusion_matrix_sql()
CLASSIFICATION_METRICS_SQL = classification_metrics_sql()
BAG_OF_WORDS_SQL = bag_of_words_sql()
SENTIMENT_THREE_WAY_SQL = sentiment_three_way_sql()
PENDING_SENTIMENT_SQL = _PENDING
