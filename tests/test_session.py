"""Session helpers and table reads by name."""

from __future__ import annotations

import pytest

from summit.errors import SchemaMismatchError
from summit.session import checkpoint_dir, new_work_dir
from summit.sources.records import read_table
from tests.helpers import bag, births


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    # Spark keeps checkpoints in a per-application folder under the setting.
    assert configured.rstrip("/").split("/")[-1] in checkpoint_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(checkpoint_dir(spark).rstrip("/"))


def test_read_table_by_name_and_path(spark, tmp_out):
    rows = [("CA", "F", 1, "Ann", 2), (None, None, None, None, None)]
    births(spark, rows).select("number", "name", "year", "gender", "state").createOrReplaceTempView("some_result")
    assert bag(read_table(spark, "some_result").collect()) == bag(rows)
    births(spark, rows).write.parquet(f"{tmp_out}/t")
    assert bag(read_table(spark, f"{tmp_out}/t").collect()) == bag(rows)
    births(spark, rows).drop("name").createOrReplaceTempView("short_result")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, "short_result")


def test_materialised_results_leave_no_cache_entry(spark, tmp_out):
    from summit.session import materialize_reliably

    births(spark, [("CA", "F", 1, "Ann", 2)] * 3).write.parquet(f"{tmp_out}/p")
    src = spark.read.parquet(f"{tmp_out}/p")
    tiny = materialize_reliably(src)
    big = materialize_reliably(spark.range(20_000).selectExpr("id", "repeat('x', 100) AS pad"))
    assert tiny.count() == 3 and big.count() == 20_000
    # Neither result is served from Spark's cache to later plans over the same input.
    assert not src.storageLevel.useMemory
    assert "InMemoryRelation" not in src._jdf.queryExecution().withCachedData().toString()
    fresh = spark.read.parquet(f"{tmp_out}/p")
    assert "InMemoryRelation" not in fresh._jdf.queryExecution().withCachedData().toString()
    for stored in (tiny, big):
        assert "LogicalRDD" in stored._jdf.queryExecution().optimizedPlan().toString()
