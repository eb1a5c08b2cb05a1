"""Every job with reference SQL returns the same rows as the SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, connect
from vidstack.plans import catalog, profiling, reports

CASES = [
    (reports.top_liked, reports.TOP_LIKED_SQL, True),
    (reports.top_viewed, reports.TOP_VIEWED_SQL, True),
    (reports.average_views, reports.AVERAGE_VIEWS_SQL, False),
    (reports.average_duration, reports.AVERAGE_DURATION_SQL, False),
    (reports.videos_per_week, reports.VIDEOS_PER_WEEK_SQL, True),
    (reports.label_counts, reports.LABEL_COUNTS_SQL, True),
    (reports.latest_snapshot, reports.LATEST_SNAPSHOT_SQL, False),
    (reports.latest_deploy, reports.LATEST_DEPLOY_SQL, False),
    (reports.engagement_ratios, reports.ENGAGEMENT_RATIOS_SQL, False),
    (reports.popularity_trends, reports.POPULARITY_TRENDS_SQL, False),
    (reports.popularity_by_year, reports.POPULARITY_BY_YEAR_SQL, False),
    (reports.view_velocity, reports.VIEW_VELOCITY_SQL, False),
    (reports.sentiment_trends, reports.SENTIMENT_TRENDS_SQL, False),
    (reports.topic_resonance, reports.TOPIC_RESONANCE_SQL, False),
    (reports.popularity_by_tag, reports.POPULARITY_BY_TAG_SQL, False),
    (reports.popularity_by_speaker, reports.POPULARITY_BY_SPEAKER_SQL, False),
    (reports.traction_trends, reports.TRACTION_TRENDS_SQL, False),
    (catalog.calendar_dim, catalog.CALENDAR_DIM_SQL, False),
    (reports.sentiment_by_category, reports.SENTIMENT_BY_CATEGORY_SQL, False),
    (catalog.title_length, catalog.TITLE_LENGTH_SQL, False),
    (catalog.date_parts, catalog.DATE_PARTS_SQL, False),
    (catalog.days_since_published, catalog.DAYS_SINCE_PUBLISHED_SQL, False),
    (catalog.lookup_date_id, catalog.LOOKUP_DATE_ID_SQL, False),
    (catalog.parse_published, catalog.PARSE_PUBLISHED_SQL, False),
    (catalog.duration_seconds_clock, catalog.DURATION_SECONDS_CLOCK_SQL, False),
    (catalog.duration_seconds_iso, catalog.DURATION_SECONDS_ISO_SQL, False),
    (catalog.split_by_tag, catalog.SPLIT_BY_TAG_SQL, False),
    (catalog.pending_sentiment, catalog.PENDING_SENTIMENT_SQL, False),
    (catalog.star_join, catalog.STAR_JOIN_SQL, False),
    (catalog.label_encode, catalog.LABEL_ENCODE_SQL, False),
    (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL, False),
    (profiling.count_missing_tokens, profiling.COUNT_MISSING_TOKENS_SQL, False),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL, False),
    (profiling.count_duplicates, profiling.COUNT_DUPLICATES_SQL, False),
    (profiling.drop_duplicates, profiling.DROP_DUPLICATES_SQL, False),
    (profiling.drop_missing, profiling.DROP_MISSING_SQL, False),
    (profiling.impute_mean, profiling.IMPUTE_MEAN_SQL, False),
    (profiling.impute_median, profiling.IMPUTE_MEDIAN_SQL, False),
    (profiling.impute_mode, profiling.IMPUTE_MODE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql, ordered):
    assert_same(job(spark, sf), sql, connect(sf), ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), sql, connect(odd), ordered=ordered)
