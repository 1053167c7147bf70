"""Streams over several micro-batches, with stops, restarts and replays."""

import datetime

from pyspark.sql import functions as F

from tallyflow.plans import consumer, streams, vehicles
from tallyflow.streaming.sources import TOPIC_SCHEMA, read_file_stream, starting_offsets_json
from tallyflow.streaming import sinks
from tallyflow.streaming.state import running_counts

T0 = datetime.datetime(2024, 3, 1, 0, 0, 0)


def messages(spark, rows):
    """Message-log rows (topic, partition, offset, seconds after T0, value)."""
    data = [(None, v.encode() if v is not None else None, t, p, o, T0 + datetime.timedelta(seconds=s), 0)
            for t, p, o, s, v in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def add_file(spark, folder, rows, name):
    messages(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def log_source(folder):
    return {"path": folder, "recursiveFileLookup": "true"}


# A no-break space is not ASCII whitespace, so "b\u00a0c" is one token.
WORDS_1 = [("word_lines", 0, 0, 1, "a a b"), ("word_lines", 1, 0, 2, "A\tb\u00a0c")]
WORDS_2 = [("word_lines", 0, 1, 12, "a"), ("word_lines", 0, 2, 13, "  "), ("numbers", 0, 0, 3, "7")]


def test_running_counts_survive_a_restart(spark, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    add_file(spark, folder, WORDS_1, "f1")
    first = streams.running_word_count_per_record(spark, "unused", source=log_source(folder), base=base)
    assert sorted(tuple(r) for r in first.collect()) == [("A", 1), ("a", 1), ("a", 2), ("b", 1), ("b\u00a0c", 1)]
    add_file(spark, folder, WORDS_2, "f2")
    after = streams.running_word_count_per_record(spark, "unused", source=log_source(folder), base=base)
    assert sorted(tuple(r) for r in after.collect()) == [
        ("A", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b\u00a0c", 1)]
    totals = streams.running_word_totals(spark, "unused", source=log_source(folder), base=str(tmp_path / "totals"))
    assert sorted(tuple(r) for r in totals.collect()) == [("A", 1), ("a", 3), ("b", 1), ("b\u00a0c", 1)]


def test_running_counts_reach_every_number_once_in_small_chunks(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    read = lambda: read_file_stream(spark, folder, "parquet", "word string", recursiveFileLookup="true")
    for name in "ab":
        spark.createDataFrame([("x",)] * 25 + [("y",), (None,)], "word string").repartition(3).write.parquet(f"{folder}/{name}")
        # The second run starts from the state of the first.
        sinks.run_to_end(running_counts(read(), "word", chunk=4), str(tmp_path / "checkpoint"), sinks.batch_folder_writer(out))
    rows = sorted((tuple(r) for r in spark.read.parquet(out).select("word", "count").collect()), key=str)
    assert rows == sorted([("x", i) for i in range(1, 51)] + [("y", 1), ("y", 2), (None, 1), (None, 2)], key=str)


def test_per_batch_counts_add_up_to_totals(spark, tmp_path):
    folder = str(tmp_path / "log")
    add_file(spark, folder, WORDS_1, "f1")
    add_file(spark, folder, WORDS_2, "f2")
    add_file(spark, folder, [("word_lines", 2, 0, 30, "Z z")], "f3")
    stream = streams.decode(streams.read_topic(spark, ["word_lines"], log_source(folder), max_per_trigger=1)).select("value")
    out = streams.stream_word_count_per_batch(spark, "unused", base=str(tmp_path / "job"), lines=stream)
    assert out.select("batch_id").distinct().count() == 3
    totals = {r.word: r.total for r in out.groupBy("word").agg(F.sum("count").alias("total")).collect()}
    assert totals == {"a": 3, "b": 1, "A": 1, "b\u00a0c": 1, "Z": 1, "z": 1}


def test_late_message_still_counts_in_its_window(spark, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    add_file(spark, folder, [("numbers", 0, 0, 25, "5"), ("numbers", 0, 1, 31, "x")], "f1")
    streams.number_window_sum(spark, "unused", source=log_source(folder), base=base)
    add_file(spark, folder, [("numbers", 1, 0, 9, "-2"), ("numbers", 1, 1, 20, " 7")], "f2")
    got = {r.window_start.second: r.total for r in streams.number_window_sum(spark, "unused", source=log_source(folder), base=base).collect()}
    assert got == {50: -2, 0: -2, 10: 5, 20: 5}


def test_top_ads_stream_resumes_without_double_counting(spark, tmp_path):
    folder, base = str(tmp_path / "clicks"), str(tmp_path / "job")
    # Made-up click lines arriving in two files.
    first = [("1 p1 c u1 5",), ("1 p1 c u1 5",), ("1 p1 c u2 6",), ("bad",)]
    second = [("2 p1 c u3 6",), ("2 p1 c u3 6",), ("2 p2 c u4 9",)]
    spark.createDataFrame(first, "line string").coalesce(1).write.parquet(f"{folder}/a")
    read = lambda: read_file_stream(spark, folder, "parquet", "line string", recursiveFileLookup="true")
    one = {r.province: r.top_ads for r in streams.ad_top_ads_by_province_stream(spark, "unused", base=base, stream=read()).collect()}
    assert one == {"p1": "5:6"}
    spark.createDataFrame(second, "line string").coalesce(1).write.parquet(f"{folder}/b")
    two = {r.province: r.top_ads for r in streams.ad_top_ads_by_province_stream(spark, "unused", base=base, stream=read()).collect()}
    assert two == {"p1": "6:5", "p2": "9"}


def test_consumer_resumes_from_stored_offsets(spark, tmp_path):
    folder = str(tmp_path / "log")
    rows = [("bus_telemetry", p, o, o, f"m{p}-{o}") for p in range(3) for o in range(7)] + [("other", 0, 0, 0, "x")]
    add_file(spark, folder, rows, "f1")
    store = str(tmp_path / "offsets")
    seen = []
    process = lambda batch, batch_id: seen.extend((r.partition, r.offset) for r in batch.collect())
    consumer.consume(spark, log_source(folder), "bus_telemetry", "g1", store, process, {0: 0, 1: 3, 2: 10},
                     max_offsets=2, max_batches=1)
    assert sorted(seen) == [(0, 0), (0, 1), (1, 3), (1, 4)]
    final = consumer.consume(spark, log_source(folder), "bus_telemetry", "g1", store, process, {0: 0, 1: 3, 2: 10},
                             max_offsets=2)
    assert sorted((r.partition, r.next_offset) for r in final.collect()) == [(0, 7), (1, 7), (2, 10)]
    assert sorted(set(seen)) == [(0, o) for o in range(7)] + [(1, o) for o in range(3, 7)]


def test_consumer_passes_offset_gaps(spark, tmp_path):
    folder, store, seen = str(tmp_path / "log"), str(tmp_path / "offsets"), []
    spark.sql("""SELECT cast(null AS binary) AS key, cast('x' AS binary) AS value, 't' AS topic, p AS partition, o AS offset,
                 timestamp'2024-01-01' AS timestamp, 0 AS timestampType
                 FROM VALUES (0, 0L), (0, 4L), (0, 5004L), (1, 90000L) AS v(p, o)""").write.parquet(folder)
    final = consumer.consume(spark, {"path": folder}, "t", "g", store, lambda b, _: seen.extend(r.offset for r in b.collect()), {1: 7}, max_offsets=5)
    assert sorted(seen) == [0, 4, 5004, 90000]
    assert sorted((r.partition, r.next_offset) for r in final.collect()) == [(0, 5005), (1, 90001)]


def test_kafka_start_offsets_fill_unlisted_partitions():
    text = starting_offsets_json({("t", 0): 5}, {"t": [0, 1]})
    assert text == '{"t": {"0": 5, "1": -2}}'


def test_text_folder_stream_reads_old_and_new_files_once(spark, tmp_path):
    folder, base = tmp_path / "in", str(tmp_path / "job")
    folder.mkdir()
    (folder / "a.txt").write_text("one\ntwo\n")
    assert sorted(r.value for r in streams.text_folder_stream(spark, str(folder), base=base).collect()) == ["one", "two"]
    (folder / "b.txt").write_text("three\n")
    got = sorted(r.value for r in streams.text_folder_stream(spark, str(folder), base=base).collect())
    assert got == ["one", "three", "two"]


def test_publish_lines_numbers_lines_in_order(spark, tmp_path):
    lines = spark.createDataFrame([(f"line {i:03d}",) for i in range(50)], "line string").repartition(4)
    sink = {"path": str(tmp_path / "topics")}
    streams.publish_lines(lines, "t", sink)
    got = sorted((int.from_bytes(r.key, "big", signed=True), bytes(r.value).decode()) for r in streams.read_published(spark, sink, "t").collect())
    assert got == [(i, f"line {i:03d}") for i in range(50)]


def test_window_sum_with_a_watermark_matches_when_nothing_is_late(spark, tmp_path):
    folder = str(tmp_path / "log")
    add_file(spark, folder, [("numbers", 0, 0, 5, "1"), ("numbers", 0, 1, 15, "2")], "f1")
    add_file(spark, folder, [("numbers", 0, 2, 25, "4")], "f2")
    plain = streams.number_window_sum(spark, "unused", source=log_source(folder), base=str(tmp_path / "a"))
    marked = streams.number_window_sum(spark, "unused", source=log_source(folder), base=str(tmp_path / "b"), watermark="1 hour")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, marked.collect()))
    assert sorted(r.total for r in plain.collect()) == [1, 3, 4, 6]


def test_telemetry_rows_reach_the_database_with_their_batch(spark, tmp_path):
    folder = str(tmp_path / "log")
    # Made-up telemetry messages: one short, one with an extra field.
    rows = [("bus_telemetry", 0, 0, 1, "D1,S,T,P,1.0_2.0,5,90,100,2024-03-01 00:00:00,1,2,0,1,0,45"),
            ("bus_telemetry", 0, 1, 2, "D2,S"),
            ("bus_telemetry", 1, 0, 3, "D3,S,T,P,3_4,5,90,100,t,1,2,0,1,0,45,extra")]
    add_file(spark, folder, rows, "f1")
    got = streams.telemetry_positions_jdbc(spark, "unused", source=log_source(folder), base=str(tmp_path / "job"))
    assert sorted([(r.lg_lat, r.deploy_num) for r in got.collect()], key=repr) == [("1.0_2.0", "D1"), ("3_4", "D3"), (None, "D2")]
    assert got.select("batch_id").distinct().count() == 1


def test_reformat_resumes_without_repeating_or_losing_messages(spark, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    m = "<<<!>>>"
    add_file(spark, folder, [("marked_log", 0, 0, 1, f"{m}a{m},{m}b{m},,"), ("marked_log", 0, 1, 2, f",{m}{m},c")], "f1")
    streams.marked_log_reformat(spark, "unused", source=log_source(folder), base=base)
    add_file(spark, folder, [("marked_log", 1, 0, 3, f"{m}x{m}"), ("numbers", 0, 0, 4, "5")], "f2")
    got = sorted(r.value for r in streams.marked_log_reformat(spark, "unused", source=log_source(folder), base=base).collect())
    assert got == ["a|b", "x", "||c"]


def test_batch_counts_and_offset_ranges_cover_every_message(spark, tmp_path):
    folder = str(tmp_path / "log")
    for i in range(3):
        add_file(spark, folder, [("numbers", p, i * 10 + o, o, str(o)) for p in range(2) for o in range(4)], f"f{i}")
    counts = streams.topic_batch_counts(spark, "unused", source=log_source(folder), base=str(tmp_path / "c"), max_per_trigger=1)
    assert counts.count() == 3 and sum(r["count"] for r in counts.collect()) == 24
    ranges = streams.topic_offset_ranges(spark, "unused", source=log_source(folder), base=str(tmp_path / "r"), max_per_trigger=1)
    spans = sorted((r.partition, r.from_offset, r.until_offset) for r in ranges.collect())
    assert spans == [(p, i * 10, i * 10 + 4) for p in range(2) for i in range(3)]


def test_bounded_batches_are_full_whatever_the_gaps_and_stops(spark, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    add_file(spark, folder, [("a", 0, 1000 * o, o, "x") for o in range(11)] + [("b", 1, o, o, None) for o in range(6)], "f1")
    count = lambda: sorted(tuple(r) for r in streams.topic_batch_counts_bounded(spark, "unused", 5, log_source(folder), base).collect())
    assert count() == [(0, 5), (1, 5), (2, 5), (3, 2)] == count()
    add_file(spark, folder, [("a", 0, 10**7 + o, o, "x") for o in range(6)] + [("c", 0, 0, 0, "x")], "f2")
    assert count() == [(0, 5), (1, 5), (2, 5), (3, 2), (4, 5), (5, 2)]


def test_latest_position_outlives_late_messages_and_a_restart(spark, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    # Made-up telemetry: equal times, late, repeated and unreadable messages.
    say = lambda sim, place, clock: f"D,{sim},T,P,{place},5,90,100,2024-03-01 {clock}"
    add_file(spark, folder, [("bus_telemetry", 0, 0, 1, say("s", "9.5_1", "10:00:00")), ("bus_telemetry", 0, 1, 2, say("s", "10_1", "10:00:00")),
                             ("bus_telemetry", 0, 2, 2, say("s", "10_-2", "10:00:00")), ("bus_telemetry", 0, 3, 3, say("", "1_1", "10:00:00"))], "f1")
    read = lambda: sorted((r.sim_num, r.time.hour, r.longitude, r.latitude) for r in vehicles.vehicle_latest_positions(spark, "unused", log_source(folder), base).collect())
    assert read() == [("s", 10, 10.0, 1.0)]
    add_file(spark, folder, [("bus_telemetry", 1, 0, 9999, say("s", "80_80", "09:59:59")), ("bus_telemetry", 1, 1, 9999, say("s", "81_", "11:00:00")),
                             ("bus_telemetry", 1, 2, 9999, say("s", "81_1", "24:00:00")), ("bus_telemetry", 1, 3, 9999, say("t", "-1.25_0", "00:00:00"))], "f2")
    assert read() == [("s", 10, 10.0, 1.0), ("t", 0, -1.25, 0.0)]


def test_counting_a_batch_takes_one_stage(spark, tmp_path, monkeypatch):
    batches = []
    monkeypatch.setattr(streams.sinks, "run_to_end", lambda stream, checkpoint, process: batches.append(process))
    path = str(tmp_path / "log")
    messages(spark, [("a", p, o, 0, "x") for p in range(2) for o in range(5)]).write.parquet(path)
    streams.topic_batch_counts(spark, "", {"path": path}, str(tmp_path / "job"))
    batch, group = spark.read.parquet(path), "counting a batch"
    spark.sparkContext.setJobGroup(group, group)
    try:
        batches[0](batch, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(group)) == 1
