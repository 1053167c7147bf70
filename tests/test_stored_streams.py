"""Stream jobs over tables stored as one file and as a folder of files."""

import os

import pytest

from tallyflow.plans import streams


@pytest.mark.parametrize("job,table", [(streams.topic_decode, "topic_messages"), (streams.running_word_totals, "topic_messages"),
                                       (streams.ad_clicks_blocklist_stream, "ad_clicks")])
def test_one_file_and_many_files_give_the_same_rows(spark, small_dir, tmp_path, job, table):
    stored = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    stored.repartition(4).write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = lambda folder: sorted(map(tuple, job(spark, folder).collect()), key=repr)
    one, many = rows(small_dir), rows(str(tmp_path))
    assert one == many and len(one) > 0


def test_text_export_returns_the_last_totals_again(spark, small_dir, tmp_path):
    base = str(tmp_path / "run")
    first = sorted(map(tuple, streams.running_totals_text_export(spark, small_dir, base=base).collect()))
    assert first and first == sorted(map(tuple, streams.running_totals_text_export(spark, small_dir, base=base).collect()))
