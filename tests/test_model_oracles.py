"""Sentiment, term statistics and cleaning jobs match their reference SQL.

The labelled set at sf0.01 is too small for the production document
frequency bound, so the model operators are also checked with min_df = 5.
"""

import pytest

from tests.oracle import assert_same, connect
from vidstack.operators import naive_bayes as nb
from vidstack.plans import profiling, sentiment, sketches
from vidstack.sources.tables import Tables

CASES = [
    (sentiment.fit_vocabulary, sentiment.FIT_VOCABULARY_SQL),
    (sentiment.naive_bayes_predict, sentiment.NAIVE_BAYES_PREDICT_SQL),
    (sentiment.confusion_matrix, sentiment.CONFUSION_MATRIX_SQL),
    (sentiment.classification_metrics, sentiment.CLASSIFICATION_METRICS_SQL),
    (sentiment.sentiment_three_way, sentiment.SENTIMENT_THREE_WAY_SQL),
    (sentiment.bag_of_words, sentiment.BAG_OF_WORDS_SQL),
    (sketches.word_frequencies, sketches.WORD_FREQUENCIES_SQL),
    (sketches.heavy_hitter_terms, sketches.HEAVY_HITTER_TERMS_SQL),
    (profiling.clean_dataset, profiling.CLEAN_DATASET_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql, connect(root))


def test_fitted_parameters_match_sql(spark, sf):
    assert_same(sentiment.naive_bayes_fit(spark, sf), sentiment.NAIVE_BAYES_FIT_SQL, connect(sf))


@pytest.mark.parametrize("min_df", [2, 5])
def test_model_with_small_min_df(spark, sf, min_df):
    con = connect(sf)
    docs = nb.documents(Tables(spark, sf).labelled_transcripts)
    vocab = nb.fit_vocabulary(docs, min_df=min_df)
    assert vocab.count() > 10
    assert_same(vocab, sentiment.vocabulary_sql(min_df), con)
    params = nb.naive_bayes_fit(docs, vocab)
    assert_same(params, sentiment.naive_bayes_fit_sql(min_df), con)
    pred = nb.naive_bayes_predict(docs, params)
    assert_same(pred, sentiment.naive_bayes_predict_sql(min_df), con)
    assert_same(nb.confusion_matrix(pred), sentiment.confusion_matrix_sql(min_df), con)
    assert_same(nb.classification_metrics(pred), sentiment.classification_metrics_sql(min_df), con)
    videos = Tables(spark, sf).videos
    assert_same(nb.sentiment_three_way(videos, params), sentiment.sentiment_three_way_sql(min_df), con)
    pending = nb.pending_sentiment(videos)
    assert_same(nb.bag_of_words(pending, vocab, "video_id"), sentiment.bag_of_words_sql(min_df), con)
