"""Visits: runs of events of one client without a long pause."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, client: Sequence[str], time: str, pause_seconds: int = 1800, page: Column | None = None) -> DataFrame:
    """(client columns, session_start, session_end, requests, pages) of every visit.

    A visit ends where the next event comes more than ``pause_seconds`` after
    the last one.  Two events in one time slot of that length always belong
    together, so events are first counted per client and slot, and only slots
    are put in order: a client with very many events costs a row per slot, not
    one long sort.  ``page`` is a column whose distinct non-NULL values are
    counted per visit.  Client columns may be NULL, which is a value of its own.
    """
    slot = F.floor(F.unix_micros(time) / F.lit(pause_seconds * 1_000_000))
    tagged = events.select(F.struct(*client).alias("_client"), slot.alias("_slot"), F.col(time).alias("_time"), (page if page is not None else F.lit(None)).alias("_page"))
    slots = tagged.groupBy("_client", "_slot").agg(F.min("_time").alias("_first"), F.max("_time").alias("_last"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy("_client").orderBy("_slot")
    apart = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(own)) > pause_seconds * 1_000_000
    begins = F.when(F.coalesce(apart, F.lit(True)), F.col("_first"))
    slots = slots.withColumn("_begins", begins).withColumn("session_start", F.last("_begins", ignorenulls=True).over(own))
    visits = slots.groupBy("_client", "session_start").agg(F.max("_last").alias("session_end"), F.sum("_n").alias("requests"))
    if page is None:
        return visits.select("_client.*", "session_start", "session_end", "requests", F.lit(0).cast("long").alias("pages"))
    seen = tagged.where(F.col("_page").isNotNull()).select("_client", "_slot", "_page").distinct()
    seen = seen.join(slots.select("_client", "_slot", "session_start"), ["_client", "_slot"]).select("_client", "session_start", "_page").distinct()
    pages = seen.groupBy("_client", "session_start").agg(F.count(F.lit(1)).alias("pages"))
    return visits.join(pages, ["_client", "session_start"], "left").select("_client.*", "session_start", "session_end", "requests", F.coalesce("pages", F.lit(0)).alias("pages"))
