"""The streaming top record per group agrees with the batch operator."""

from __future__ import annotations

import pytest

from summit.operators.groups import top_per_group
from summit.streaming.top_records import current_winners, run_top_records
from tests.helpers import bag, births

FIRST = [("CA", "M", 1960, "David", 7922), ("NY", "M", 1960, "John", 8333), ("AA", "F", 1, "Ann", None)]
SECOND = [("NY", "M", 1960, "Michael", 8938), ("AA", "F", 1, "Bea", 5), ("ZZ", "F", None, "Ida", 7)]


def test_stream_keeps_winners_across_batches(spark, tmp_out):
    source, out, checkpoint = f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/checkpoint"
    births(spark, FIRST).write.parquet(f"{source}/part=1")
    run_top_records(spark, source, out, checkpoint).awaitTermination()
    assert bag(current_winners(spark, out).collect()) == bag(top_per_group(births(spark, FIRST), ["year"], "number").collect())

    births(spark, SECOND).write.parquet(f"{source}/part=2")
    run_top_records(spark, source, out, checkpoint).awaitTermination()
    everything = births(spark, FIRST + SECOND)
    got = current_winners(spark, out).select("state", "gender", "year", "name", "number").collect()
    assert bag(got) == bag(top_per_group(everything, ["year"], "number").collect())


def test_backlog_in_small_batches_gives_the_same_winners(spark, tmp_out):
    source, out, checkpoint = f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/checkpoint"
    for i, rows in enumerate([FIRST, SECOND, FIRST[:1]]):
        births(spark, rows, 2).write.parquet(f"{source}/part={i}")
    run_top_records(spark, source, out, checkpoint, max_files_per_batch=1).awaitTermination()
    got = current_winners(spark, out).select("state", "gender", "year", "name", "number").collect()
    assert bag(got) == bag(top_per_group(births(spark, FIRST + SECOND), ["year"], "number").collect())


def test_streaming_query_reads_a_folder_dataset(spark, tmp_out):
    from summit.plans.winners import streaming_top_name_per_year

    births(spark, FIRST + SECOND, 3).write.parquet(f"{tmp_out}/name_counts.parquet")
    got = streaming_top_name_per_year(spark, tmp_out).collect()
    assert bag(got) == bag(top_per_group(births(spark, FIRST + SECOND), ["year"], "number").collect())


def test_a_file_without_a_field_stops_the_stream(spark, tmp_out):
    source, out, checkpoint = f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/checkpoint"
    births(spark, FIRST).write.parquet(f"{source}/part=1")
    run_top_records(spark, source, out, checkpoint).awaitTermination()
    births(spark, SECOND).drop("number").write.parquet(f"{source}/part=2")
    with pytest.raises(Exception, match="missing field 'number'"):
        run_top_records(spark, source, out, checkpoint).awaitTermination()
    # Readers still find the winners from before.
    assert bag(current_winners(spark, out).collect()) == bag(top_per_group(births(spark, FIRST), ["year"], "number").collect())


def test_an_unfinished_version_is_not_read(spark, tmp_out):
    births(spark, FIRST).write.parquet(f"{tmp_out}/000000001-a")
    births(spark, SECOND).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_out}/000000002-b")
    assert bag(current_winners(spark, tmp_out).collect()) == bag(FIRST)
