"""Landing and warehouse jobs match their reference SQL at sf0.01 and on odd rows."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, connect
from vidstack.plans import warehouse


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_loaded_facts_match_sql_without_ids(spark, request, folder, scratch):
    root = request.getfixturevalue(folder)
    out = warehouse.load_snapshot_facts(spark, root, warehouse_root=scratch)
    old_ids = spark.read.parquet(f"{root}/video_stats.parquet").select("video_statistics_id")
    new = out.join(old_ids, "video_statistics_id", "left_anti").drop("video_statistics_id")
    assert_same(new, warehouse.NEW_FACTS_SQL, connect(root))
    assert out.select("video_statistics_id").distinct().count() == out.count() - (
        spark.read.parquet(f"{root}/video_stats.parquet").count()
        - spark.read.parquet(f"{root}/video_stats.parquet").select("video_statistics_id").distinct().count())


def test_loading_twice_adds_nothing(spark, sf, scratch):
    first = warehouse.load_snapshot_facts(spark, sf, warehouse_root=scratch).count()
    second = warehouse.load_snapshot_facts(spark, sf, warehouse_root=scratch).count()
    assert first == second


def test_expiry_is_idempotent(spark, sf, scratch):
    once = warehouse.expire_snapshots(spark, sf, warehouse_root=scratch)
    twice = warehouse.expire_snapshots(spark, sf, warehouse_root=scratch)
    assert sorted(once.select("video_statistics_id").collect()) == sorted(
        twice.select("video_statistics_id").collect())
    expired = [r["deploy_id"] for r in spark.read.parquet(f"{sf}/deploys.parquet")
               .where(F.col("deployed_at") < F.lit("2024-01-23T00:00:00Z").cast("timestamp")).collect()]
    assert expired
    assert twice.where(F.col("deploy_id").isin(*expired)).count() == 0
