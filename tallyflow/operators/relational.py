"""Relational building blocks: projections, joins, aggregates, rankings and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Row estimate under which a join side is broadcast after its size has been counted.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# --- projections and predicates ----------------------------------------------------


def split_fields(df: DataFrame, col: str, pattern: str, names: Mapping[str, int], trim: bool = True) -> DataFrame:
    """Split a text column on ``pattern`` and keep the named zero-based positions (NULL if absent)."""
    source = F.trim(F.col(col)) if trim else F.col(col)
    parts = F.split(source, pattern)
    return df.select(*[F.get(parts, i).alias(n) for n, i in names.items()])


def conform(df: DataFrame, schema: T.StructType, lenient: bool = False) -> DataFrame:
    """Bind columns by name and cast them to ``schema``; a missing column is an error.

    ``lenient`` turns values that do not convert into NULL instead of failing.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    cast = (lambda c, t: c.try_cast(t)) if lenient else (lambda c, t: c.cast(t))
    return df.select(*[cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose ``col`` is one of a short literal list (NULL rows are dropped too)."""
    return df.where(~F.col(col).isin(list(values)))


def run_sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL text over the given frames, each registered as a temporary view of its keyword name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)


# --- joins ----------------------------------------------------------------------------


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` holds at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Keep every left row; right columns of unmatched rows take ``defaults`` (else NULL)."""
    joined = left.join(right, on=_cols(on), how="left")
    for name, value in (defaults or {}).items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows whose key has no match on the right."""
    return left.join(right, on=_cols(on), how="left_anti")


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left_values", right_name: str = "right_values") -> DataFrame:
    """One row per key of either side with both sides' values as sorted arrays (empty when absent).

    Both sides are tagged and unioned so the grouping needs a single shuffle.
    """
    tagged = left.select(F.col(key).alias("key"), F.col(left_value).alias("lv"), F.lit(None).cast(right.schema[right_value].dataType).alias("rv"), F.lit(0).alias("side")).unionByName(
        right.select(F.col(key).alias("key"), F.lit(None).cast(left.schema[left_value].dataType).alias("lv"), F.col(right_value).alias("rv"), F.lit(1).alias("side"))
    )
    return tagged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == 0, F.col("lv")))).alias(left_name),
        F.sort_array(F.collect_list(F.when(F.col("side") == 1, F.col("rv")))).alias(right_name),
    ).withColumnRenamed("key", key)


def bucket_table(df: DataFrame, name: str, key: str | Sequence[str], buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``key`` and return the stored table.

    Two tables bucketed the same way on the join key join without an exchange.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, *_cols(key)).sortBy(*_cols(key)).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def range_join(points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str,
               bin_width: int | None = None, broadcast_max_rows: int = BROADCAST_MAX_ROWS,
               max_bins: int = 1024) -> DataFrame:
    """Pairs of point and range rows with ``lo <= value <= hi``, as an equi-join on value bins.

    Each range is exploded into the bins it covers and each point falls in
    one bin per level, so every matching pair appears exactly once and
    overlapping ranges each give a row.  Without ``bin_width`` the mean range
    width is used.  A range that would cover more than ``max_bins`` bins
    uses a coarser level (``max_bins`` times wider, as often as needed), so
    one very wide range cannot explode the table; points carry one bin per
    level in use, which is a single bin when every range is narrow.  The
    exploded ranges are broadcast only when their counted size allows.
    """
    ranges = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    stats = ranges.agg(F.avg(F.col(hi) - F.col(lo) + 1).alias("w"), F.max(F.col(hi) - F.col(lo) + 1).alias("m")).first()
    if bin_width is None:
        bin_width = max(1, int(stats["w"] or 1))
    widest = int(stats["m"] or 1)
    widths = [int(bin_width)]
    while widest // widths[-1] + 1 > max_bins:
        widths.append(widths[-1] * max_bins)

    def bin_of(c: Column, width: int) -> Column:
        return F.floor(c / F.lit(width)).cast("long")

    level = F.lit(len(widths) - 1)
    for i in reversed(range(len(widths) - 1)):
        fits = bin_of(F.col(hi), widths[i]) - bin_of(F.col(lo), widths[i]) < max_bins
        level = F.when(fits, F.lit(i)).otherwise(level)
    width_of = F.element_at(F.array(*[F.lit(w) for w in widths]), level + 1)
    leveled = ranges.withColumn("_lvl", level.cast("int")).withColumn("_w", width_of)
    exploded = leveled.withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col(lo) / F.col("_w")).cast("long"), F.floor(F.col(hi) / F.col("_w")).cast("long")))
    ).drop("_w")
    exploded = broadcast_if_small(exploded, broadcast_max_rows)
    if len(widths) == 1:
        binned = points.withColumn("_lvl", F.lit(0)).withColumn("_bin", bin_of(F.col(value), widths[0]))
    else:
        per_level = F.array(*[F.struct(F.lit(i).alias("_lvl"), bin_of(F.col(value), w).alias("_bin")) for i, w in enumerate(widths)])
        binned = points.withColumn("_pb", F.explode(per_level)).select("*", "_pb._lvl", "_pb._bin").drop("_pb")
    joined = binned.join(exploded, on=["_lvl", "_bin"], how="inner").where(F.col(value).between(F.col(lo), F.col(hi)))
    return joined.drop("_lvl", "_bin")


# Most keys that are ever treated as frequent, whatever the size of the data.
MAX_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, limit: int = 100_000) -> DataFrame:
    """(key, parts): keys with more than ``limit`` rows, and over how many tasks to deal each.

    In very large tables the limit grows, so that there are never more than
    ``MAX_HOT_KEYS`` such keys and the result can be broadcast.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counted.agg(F.sum("_n")).first()[0] or 0
    limit = max(limit, -(-total // MAX_HOT_KEYS))
    return counted.where(F.col("_n") > limit).select(key, F.ceil(F.col("_n") / limit).cast("int").alias("parts"))


def spread_join(many: DataFrame, few: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Inner join on ``key`` in which no task holds all rows of a frequent key.

    Rows of ``many`` with a key in ``hot`` (from :func:`hot_keys`) are dealt out
    by their other columns, and the rows of ``few`` go to each of their parts.
    """
    hot = F.broadcast(hot)
    parts = F.coalesce("parts", F.lit(1))
    dealt = many.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), parts).cast("int")).drop("parts")
    copied = few.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")


# --- aggregates ------------------------------------------------------------------------


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key combination (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_range_by(df: DataFrame, key: str, value: str, min_above: float,
                   key_name: str | None = None, min_name: str = "min_value", max_name: str = "max_value") -> DataFrame:
    """Smallest and largest non-NULL ``value`` per ``key``, keeping groups whose minimum exceeds ``min_above``."""
    out = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias(key_name or key)).agg(
        F.min(value).alias(min_name), F.max(value).alias(max_name)
    )
    return out.where(F.col(min_name) > F.lit(min_above))


def distinct_count(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Number of distinct values of ``col``; NULL counts as one value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def approx_distinct(col: str, log_size: int = 14) -> Column:
    """Aggregate: estimated distinct values, near exact for small groups, whose sketches stay small as well."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(log_size))).cast("double")


def sum_by(df: DataFrame, key: str | Sequence[str], *measures: str) -> DataFrame:
    """Several sums per key in one aggregation."""
    return df.groupBy(*_cols(key)).agg(*[F.sum(m).alias(m) for m in measures])


def concat_by(df: DataFrame, keys: str | Sequence[str], col: str, sep: str = " ", order: str | None = None,
              name: str | None = None) -> DataFrame:
    """Join each group's values into one string, ordered by ``order`` (default: the values)."""
    if order is None:
        agg = F.array_join(F.sort_array(F.collect_list(col)), sep)
    else:
        agg = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v")))), lambda s: s["v"]), sep)
    return df.groupBy(*_cols(keys)).agg(agg.alias(name or col))


def centroids(df: DataFrame, key: str, features: Sequence[str], name: str = "centroid") -> DataFrame:
    """Element-wise mean of the feature columns per group, plus the group size."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f) for f in features]).alias(name)
    )


def yoy_growth(df: DataFrame, amount: str, date: str, base: int, target: int, by: Sequence[str] = ()) -> DataFrame:
    """(S_target - S_base) / S_base of yearly sums, 0.0 when |S_base| < 1e-7.

    Two conditional sums keep partial aggregation; amounts are summed as
    decimals so the totals do not depend on row order.
    """
    year = F.year(F.col(date))
    amt = F.col(amount).cast("decimal(38,6)")
    valid = F.col(amount).isNotNull() & F.col(date).isNotNull()
    sums = df.where(valid).groupBy(*by).agg(
        F.coalesce(F.sum(F.when(year == base, amt)), F.lit(0)).cast("double").alias("s_base"),
        F.coalesce(F.sum(F.when(year == target, amt)), F.lit(0)).cast("double").alias("s_target"),
    )
    rate = F.when(F.abs(F.col("s_base")) < 1e-7, F.lit(0.0)).otherwise((F.col("s_target") - F.col("s_base")) / F.col("s_base"))
    return sums.select(*by, rate.alias("rate"))


# --- windows, ordering, sampling ------------------------------------------------------


def with_next(df: DataFrame, col: str, order: str, by: Sequence[str] = (), offset: int = 1, default=None,
              name: str = "next") -> DataFrame:
    """The value of ``col`` ``offset`` rows later in ``order`` within ``by``."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(name, F.lead(col, offset, default).over(w))


def top_n_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int = 3,
                    rank_name: str = "rank") -> DataFrame:
    """Exactly the first ``n`` rows of each group by a total order, with their 1-based rank."""
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Rows whose key hashes below ``fraction``: first 8 hex digits of md5(key as text) / 2^32.

    The choice depends only on the key, so it is repeatable and keeps
    repeated rows together.
    """
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("double") / float(2 ** 32)
    return df.where(h < F.lit(float(fraction)))


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, key: str | None = None) -> DataFrame:
    """A sample without replacement: by a seeded random draw, or by hashing ``key`` when given.

    The keyed form is repeatable across engines and keeps equal keys together.
    """
    if key is not None:
        return sample_by_key(df, key, fraction)
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def union(a: DataFrame, b: DataFrame, distinct: bool = True) -> DataFrame:
    """Positional union; ``distinct`` removes duplicates."""
    out = a.union(b)
    return out.distinct() if distinct else out


def explode_delimited(df: DataFrame, col: str, sep: str = ",", keep: Sequence[str] = (),
                      pos_name: str = "pos", item_name: str = "tag") -> DataFrame:
    """One row per item of a delimited text column, with its zero-based position; NULL gives no rows."""
    return df.select(*keep, F.posexplode(F.split(F.col(col), rf"\Q{sep}\E", -1)).alias(pos_name, item_name))


def date_segments(df: DataFrame, start: str, end: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Consecutive segments between all distinct endpoint dates; the last pairs with itself.

    Endpoints are deduplicated before the window, so the single ordered
    partition holds one row per distinct calendar date at most.
    """
    def as_date(c: str) -> Column:
        text = F.trim(F.col(c))
        shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(shaped, F.try_to_date(text, fmt))

    points = df.select(F.explode(F.array(as_date(start), as_date(end))).alias("d")).where(F.col("d").isNotNull()).distinct()
    paired = with_next(points, "d", "d", name="next")
    return paired.select(F.col("d").alias("startdate"), F.coalesce("next", "d").alias("enddate"))


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """1-based position of every row in a total order, without a single-partition window.

    The frame is range-partitioned and sorted, each row gets its partition's
    monotonically increasing id, and a per-partition offset table (one row
    per partition, so small by construction) turns those ids into
    positions.  The sorted frame is checkpointed so the ids stay fixed if a
    task is recomputed.
    """
    from tallyflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_gp_pid", F.spark_partition_id()).withColumn("_gp_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    per_part = tagged.groupBy("_gp_pid").agg(F.count(F.lit(1)).alias("_gp_n"), F.min("_gp_mid").alias("_gp_first"))
    w = Window.orderBy("_gp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_gp_before", F.coalesce(F.sum("_gp_n").over(w), F.lit(0)))
    out = tagged.join(F.broadcast(offsets), "_gp_pid")
    return out.withColumn(name, (F.col("_gp_before") + F.col("_gp_mid") - F.col("_gp_first") + 1).cast("long")).drop(
        "_gp_pid", "_gp_mid", "_gp_n", "_gp_first", "_gp_before"
    )
