"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyflow.operators.relational import global_positions
from tallyflow.session import ensure_checkpoint_dir

#: Up to so many sources, a few MB, their plan is sent to the documents; beyond, Spark deals both out and splits large sources.
BROADCAST_SOURCES = 50_000
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column | str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): the words that the mix takes of each source.

    Together the targets equal the sum of all sizes.  They follow the weights,
    except that none exceeds ``max_epochs`` times its source: the excess is
    shared again among the others by weight until none is above.  Sources of
    weight 0 get nothing.  Each turn is one aggregation over the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        turn = sources.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("held"),
                           F.sum(F.when(~full, F.col("weight"))).alias("free")).first()
        if turn["n"] == clamped or not turn["free"]:
            break
        clamped, level = turn["n"], (turn["total"] - (turn["held"] or 0.0)) / turn["free"]
    return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)).cast("double"))


def cyclic_weights(docs: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, weight): total size of each source; weights repeat over sources in code point order, null last."""
    totals = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("long").alias("source_size"))
    placed = global_positions(totals, [F.col("source").asc_nulls_last()], "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return placed.select("source", "source_size", F.get(cycle, ((F.col("_place") - 1) % len(weights)).cast("int")).alias("weight"))


def mix(docs: DataFrame, sources: DataFrame, source: str = "source", size: str = "size", key: tuple[str, ...] = ("doc_id",),
        max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row of ``docs``.

    docs: has a ``size`` in words.  sources: (source, source_size, weight).
    taken: words that the mix takes of the row, repeats counted.  Every row is
    taken as often as its source's target holds the whole source; the rest of
    the target takes rows once more, in an order seeded by ``key``, and the last
    of them in part, so that the sources meet their targets to a few words.  The
    same rows and seed give the same mix.  Rows alike in key and size share
    alike; a null source is a source; columns named like the new ones are
    replaced; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in key], F.col(size))
    targets = capped_targets(sources.checkpoint(), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("_whole", epochs.cast("long"))
            .withColumn("_rest", F.round("target").cast("long") - F.col("_whole") * F.col("source_size"))
            .withColumnRenamed("source", "_source").drop("weight").checkpoint())
    rows = docs.select(F.col(source).alias("_s"), F.col(size).alias("_n"), order.alias("_order"))
    # The row at which a source's rest runs out: first the right one of 4096 bins, then the place in that bin.
    bins = rows.groupBy("_s", F.shiftright("_order", 52).alias("_bin")).agg(F.sum("_n").alias("_n"))
    found = _last(bins, plan.select("_source", "_rest"), "_bin").select(F.col("_s").alias("_source"), "_bin", F.col("_left").alias("_rest"))
    inside = rows.withColumn("_bin", F.shiftright("_order", 52)).join(
        found.select(F.col("_source").alias("_f"), F.col("_bin").alias("_b")), F.col("_s").eqNullSafe(F.col("_f")) & (F.col("_bin") == F.col("_b")), "left_semi")
    places = inside.groupBy("_s", "_order").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_alike"))
    ends = _last(places, found.select("_source", "_rest"), "_order").select(
        F.col("_s").alias("_e"), F.col("_order").alias("_end"), F.floor(F.col("_left") / F.col("_alike")).cast("long").alias("_part"))
    plan = plan.join(ends, F.col("_source").eqNullSafe(F.col("_e")), "left").drop("_e").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    # One column, named like none of the documents', holds the whole plan.
    own = "_plan"
    while own in docs.columns:
        own += "_"
    joined = docs.join(plan.select(F.struct("*").alias(own)), F.col(source).eqNullSafe(F.col(f"{own}._source")))
    again = F.when(order < F.col(f"{own}._end"), F.col(size)).when(order == F.col(f"{own}._end"), F.col(f"{own}._part")).otherwise(0)
    new = {"source_size": F.col(f"{own}.source_size"), "target": F.col(f"{own}.target"), "taken": (F.col(f"{own}._whole") * F.col(size) + again).cast("long")}
    return joined.select(*[F.col(c) for c in docs.columns if c not in new], *[c.alias(name) for name, c in new.items()])


def _last(groups: DataFrame, rests: DataFrame, by: str) -> DataFrame:
    """Of each source's groups in order, the one in which its rest runs out, and what is ``_left`` of the rest before it."""
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_s").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (groups.withColumn("_before", before).join(rests, F.col("_s").eqNullSafe(F.col("_source")))
            .withColumn("_left", F.col("_rest") - F.col("_before")).where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n"))))
