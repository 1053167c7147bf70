"""Near-duplicate documents by SimHash fingerprints compared as bit planes.

Every text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints meet in buckets that agree on all but ``radius`` of eight blocks
of eight bits, so two fingerprints within the radius share a bucket and a
bucket has a bounded number of members however common a text is.  Inside a
bucket the differing bits are stored as planes, 64 fingerprints to a word, and
the distances of one fingerprint to 64 others are counted at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyflow.llm.arrays import slices, text_bytes, words
from tallyflow.operators.graph import connected_components
from tallyflow.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 20
BLOCKS = 8
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: For each byte value, its eight bits as eight byte-wide counters.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _shingles(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words joined by single spaces; start, end and text number of each shingle in them."""
    starts, ends, owner = words(data, bounds)
    keep = np.zeros(len(data) + 1, bool)
    keep[:-1] = np.add.accumulate(np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))[:-1] > 0
    inner = ends < bounds[owner + 1]
    keep[ends[inner]] = True
    moved = np.append(0, np.cumsum(keep))
    joined = LOWER[data].copy()
    joined[ends[inner]] = 32
    joined = joined[keep[:-1]].tobytes()
    starts, lengths = moved[starts], ends - starts
    ends = starts + lengths
    count = np.bincount(owner, minlength=len(bounds) - 1)
    first = np.append(0, np.cumsum(count))[owner]
    index, last = np.arange(len(owner)), first + count[owner]
    begins = (index + width <= last) | (index == first)
    return joined, starts[begins], ends[np.minimum(index + width, last)[begins] - 1], owner[begins]


def fingerprints(column: pa.Array, width: int) -> np.ndarray:
    """SimHash of each text; zero without a word."""
    out = np.zeros(len(column), np.uint64)
    for a, b in slices(column, SLICE_BYTES):
        joined, starts, ends, owner = _shingles(*text_bytes(column.slice(a, b - a)), width)
        if not len(starts):
            continue
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        n = np.diff(np.append(first, len(owner)))
        # Byte-wide counters hold at most 255 shingles, so long texts are summed in groups.
        groups = np.flatnonzero((np.arange(len(owner)) - np.repeat(first, n)) % 255 == 0)
        some = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], groups, axis=0)
        ones = np.add.reduceat(some.view(np.uint8).reshape(-1, 64), np.searchsorted(groups, first), axis=0, dtype=np.int64)
        out[a + owner[first]] = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """SimHash of a text column as a long: XXH64 (seed 42) of its ``width``-word shingles, A-Z lower-cased."""
    @arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, width).view(np.int64))

    return of(F.col(text) if isinstance(text, str) else text)


def _planes(lanes: np.ndarray, bits: list[int]) -> np.ndarray:
    """For each bit, words that hold this bit of 64 fingerprints each."""
    return np.stack([np.packbits((lanes >> np.uint64(b)).astype(np.uint8) & 1, axis=1, bitorder="little").view(np.uint64)[:, 0] for b in bits])


def _beyond(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter is above the radius."""
    equal = ~over
    for i in reversed(range(len(counter))):
        if radius >> i & 1:
            equal = equal & counter[i]
        else:
            over = over | equal & counter[i]
            equal = equal & ~counter[i]
    return over


def _within(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For plane words left and right (bits x pairs): the pairs with a hit, and 64 x 64 hit bits of each.

    A plane adds its difference bits to carry-save counters of all lanes; pairs
    of words in which every lane is above the radius are given up.
    """
    lane = np.arange(64, dtype=np.uint64)
    live = np.arange(left.shape[1])
    counter = [np.zeros((len(live), 64), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = np.zeros((len(live), 64), np.uint64)
    for k in range(len(left)):
        query = np.uint64(0) - (left[k, live][:, None] >> lane & np.uint64(1))
        carry = query ^ right[k, live][:, None]
        for i, c in enumerate(counter):
            counter[i], carry = c ^ carry, c & carry
        over |= carry
        if k % 4 == 3 or k == len(left) - 1:
            beyond = _beyond(counter, over, radius)
            on = ~(beyond == ~np.uint64(0)).all(axis=1)
            if not on.all():
                live, over, beyond, counter = live[on], over[on], beyond[on], [c[on] for c in counter]
    return live, ~beyond if len(left) else ~over


def bucket_links(members: np.ndarray, bounds: np.ndarray, bits: list[int], radius: int, step: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, inside every bucket, all fingerprints chained by distances within the radius.

    members: fingerprints, bucket after bucket; bounds: where buckets begin and
    end; bits: those in which members of a bucket can differ.  Each member is
    linked to one representative, so a dense bucket yields no pairs.
    """
    size = np.diff(bounds)
    n_words = -(-size // 64)
    first_word = np.append(0, np.cumsum(n_words))
    bucket = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(members)) - np.repeat(bounds[:-1], size)
    slot = (first_word[bucket] + inside // 64) * 64 + inside % 64
    number = np.full(first_word[-1] * 64, -1)
    number[slot] = np.arange(len(members))
    lanes = np.zeros(len(number), np.uint64)
    lanes[slot] = members
    planes = _planes(lanes.reshape(-1, 64), bits)
    root = np.arange(len(members))
    small = first_word[:-1][n_words == 1]
    tiles = [(small[i:i + step], small[i:i + step]) for i in range(0, len(small), step)]
    tiles += [(np.full(len(r), a), r) for b in np.flatnonzero(n_words > 1) for a in range(first_word[b], first_word[b + 1])
              for i in range(a, first_word[b + 1], step) for r in (np.arange(i, min(i + step, first_word[b + 1])),)]
    for left, right in tiles:
        live, hits = _within(planes[:, left], planes[:, right], radius)
        pair, query, other = np.nonzero(np.unpackbits(hits.view(np.uint8).reshape(len(live), 64, 8), axis=2, bitorder="little"))
        x, y = number[left[live[pair]] * 64 + query], number[right[live[pair]] * 64 + other]
        keep = (x >= 0) & (y >= 0) & (x != y)
        x, y = x[keep], y[keep]
        while len(x):
            a, b = root[x], root[y]
            apart = a != b
            x, y, a, b = x[apart], y[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    far = np.flatnonzero(root != np.arange(len(root)))
    return members[far], members[root[far]]


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(src, dst): links between distinct ``fingerprint`` values whose closure joins all within ``radius`` bits."""
    if not 0 < radius < BLOCKS:
        raise ValueError(f"radius must be between 1 and {BLOCKS - 1}")
    free = [[8 * block + i for block in blocks for i in range(8)] for blocks in combinations(range(BLOCKS), radius)]
    masks = [~np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0] for bits in free]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(int(m))).alias("shared")) for i, m in enumerate(masks)])
    buckets = (prints.select("fingerprint", F.inline(keys)).groupBy("table", "shared")
               .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("table", "members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, lists = batch.column(0).to_numpy(), batch.column(1)
            for t in np.unique(table):
                own = lists.filter(pa.array(table == t))
                members = own.flatten().to_numpy().view(np.uint64)
                bounds = np.append(0, np.cumsum(own.value_lengths().to_numpy()))
                a, b = bucket_links(members, bounds, free[t], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    return buckets.mapInArrow(compare, "src long, dst long").distinct()


def _grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Rows of (doc_id, fingerprint, ...) with ``component``, the same for all that links join."""
    prints = prints.checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_n"))
    links = fingerprint_links(distinct, radius).checkpoint()
    linked = connected_components(links).select(F.col("id").alias("fingerprint"), "component").checkpoint()
    # Both sides are stored, so that a fingerprint shared by very many documents can be split over tasks.
    return prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): each row of ``docs`` with its group of near-duplicates.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; a group is everything reachable by links and is named by its smallest
    document id.  A null or blank text has fingerprint zero and is linked like
    any other.  Repeated rows stay, rows with a null id are named by their
    group's smallest other id, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grouped = _grouped(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, width).alias("fingerprint")), radius).checkpoint()
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return grouped.join(names, "component").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate group of ``docs``: the one with the smallest id, null ids last."""
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.xxhash64(F.col(doc_id), F.col(text))
    grouped = _grouped(docs.select(F.col(doc_id).alias("doc_id"), row.alias("_row"), fingerprint(text, width).alias("fingerprint")), radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    chosen = grouped.groupBy("component").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return docs.withColumn("_row", row).join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
