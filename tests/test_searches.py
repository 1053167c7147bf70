"""Late rows of numbered deliveries: judged by the deliveries before their own, whatever the micro-batches and stops."""

import datetime

import pytest

from tallyflow.plans import searches

RANGES = [(16777216, 33554431, "Aville"), (33554432, 50331647, None)]
T0 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def delivery(spark, folder, number, rows, name=None):
    """Made-up searches (hours after midnight, address, phrase) of one delivery."""
    data = [(number, T0 + datetime.timedelta(hours=h) if h is not None else None, ip, phrase) for h, ip, phrase in rows]
    spark.createDataFrame(data, searches.SEARCH_LOG).coalesce(1).write.parquet(f"{folder}/{name or number}.parquet")


@pytest.fixture()
def ranges(spark, tables):
    return tables(ip_ranges=spark.createDataFrame(RANGES, "range1 long, range2 long, city string"))


DELIVERIES = [
    [(1, "1.0.0.1", "a"), (20, "1.2.3.4", "a b"), (2, "bad", "a")],
    [(50, "2.0.0.1", "c"), (None, "1.0.0.1", "a")],  # at 50 h, the watermark of the next delivery is 26 h
    [(23, "1.0.0.1", "late"), (24, "1.0.0.1", "a"), (72, "1.0.0.1", "a")],
    [(30, "1.0.0.1", "late too"), (71, "1.0.0.1", "a")],  # exactly 48 h: the second day has just ended
]


@pytest.mark.parametrize("stops", [(), (1, 2, 3), (3,)])
def test_days_close_by_the_watermark_of_the_delivery(spark, ranges, tmp_path, stops):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    run = lambda: searches.requests_by_city_daily(spark, ranges, log_dir=folder + "/*", base=base)
    for number, rows in enumerate(DELIVERIES):
        if number in stops:
            run()
        delivery(spark, folder, number, rows)
    got = sorted((r.city, r.day.day, r["count"]) for r in run().collect())
    assert got == [("Aville", 1, 2), ("Aville", 2, 1), ("Aville", 3, 1), ("Aville", 4, 1)]


def test_a_delivery_in_two_batches_has_one_watermark(spark, ranges, tmp_path):
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    run = lambda: searches.hot_words_sliding_watermarked(spark, ranges, log_dir=folder + "/*", base=base)
    delivery(spark, folder, 0, [(1, "x", "w"), (5, "x", None)])
    delivery(spark, folder, 1, [(9, "x", "w w\tv")], "1a")
    run()
    # The first part of delivery 1 does not make its second part late; delivery 0 does, from 3:00 back.
    delivery(spark, folder, 1, [(4, "x", "u"), (3, "x", "w"), (2.99, "x", "w")], "1b")
    expected = {}
    for hours, words, mark in [(1, "w", None), (9, "wwv", 3), (4, "u", 3), (3, "w", 3), (2.99, "w", 3)]:
        for word in words:
            for slot in (0, 1):
                start = (round(hours * 3600) // 10 - slot) * 10
                counts = expected.setdefault((start, word), [0, 0])
                counts[mark is not None and start + 20 <= mark * 3600] += 1
    rows = run().collect()
    assert {(round(r.window_start.timestamp() - T0.timestamp()), r.word): [r["count"], r["late"]] for r in rows} == expected
    assert sum(r["late"] for r in rows) == 2 and all((r.window_end - r.window_start).seconds == 20 for r in rows)
