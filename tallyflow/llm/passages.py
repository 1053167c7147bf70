"""Remove passages that documents share, found by suffix arrays over shards of candidate text.

Every 50-byte string has an anchor: the first in a hashed order among its 18-byte strings.
Equal strings have equal anchors, so only text whose anchor occurs in two
documents can repeat.  That text is dealt out by anchor to shards; each shard
sorts the suffixes of its distinct pieces, takes the common prefixes of
neighbours, and knows of every string the first document that holds it.

Frequent text is combined before it travels: exact copies of a document are
settled by digest, and of equal pieces in one slice only the first one's text
goes to a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from tallyflow.llm.arrays import SubstringHashes, mixed, slices, text_bytes

SLICE_BYTES = 1 << 20
SHARD_BYTES = 4 << 20
SEED, PART = 18, 4
MOST_WINDOWS = 64
SALTS = 16
PIECES = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])


def seed_order(data: np.ndarray) -> np.ndarray:
    """A 64-bit place in a fixed order for every ``SEED``-byte string.

    Strings whose least ``PART``-byte part, by hash, lies in their middle come
    first, then those with it at an end.  Such strings keep a distance from each
    other, so that fewer anchors cover a text than in a purely random order.
    """
    hashes, n, parts = SubstringHashes(data), len(data) - SEED + 1, SEED - PART + 1
    at = np.arange(n + parts - 1)
    part = hashes.of(at, at + PART)
    least = part[:n].copy()
    for k in range(1, parts):
        np.minimum(least, part[k:k + n], out=least)
    middle, ends = part[parts // 2:parts // 2 + n] == least, (part[:n] == least) | (part[parts - 1:] == least)
    rank = np.where(middle, 0, np.where(ends, 1, 2)).astype(np.uint64)
    return rank << np.uint64(62) | hashes.of(at[:n], at[:n] + SEED) >> np.uint64(2)


def anchors(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, text number, start, count) of each run of neighbouring ``width``-byte strings with the same anchor."""
    n = len(data) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    least, span = seed_order(data), 1
    while 2 * span <= width - SEED + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:n], least[width - SEED + 1 - span:][:n])
    inside = np.zeros(n + 1, bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside[a:max(a, b - width + 1)] = True
    inside, change = inside[:n], np.append(True, least[1:] != least[:-1])
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | change))
    breaks = np.flatnonzero(~inside | change)
    ends = np.append(breaks, n)[np.searchsorted(breaks, starts, "right")]
    owner = np.searchsorted(bounds, starts, "right") - 1
    # 48 bits tell anchors apart and take less room than 64; a chance match only costs a comparison.
    return (mixed(least[starts]) >> np.uint64(16)).view(np.int64), owner, starts - bounds[owner], ends - starts


def pieces_of(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray, known: pa.ListArray, width: int) -> pa.RecordBatch:
    """The text under each text's known anchors, as rows of PIECES with at most MOST_WINDOWS strings each."""
    anchor, owner, start, count = anchors(data, bounds, width)
    marked = lambda a, o: mixed(a.view(np.uint64) + o.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    lists = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy())
    keep = np.isin(marked(anchor, owner), marked(known.flatten().to_numpy().astype(np.int64), lists))
    anchor, owner, start, count = anchor[keep], owner[keep], start[keep], count[keep]
    parts = -(-count // MOST_WINDOWS)
    which = np.repeat(np.arange(len(parts)), parts)
    ahead = MOST_WINDOWS * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    start, size = start[which] + ahead, np.minimum(count[which] - ahead, MOST_WINDOWS) + width - 1
    ends = np.cumsum(size)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[owner[which]] + start - (ends - size), size)
    binary = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[places])])
    return pa.RecordBatch.from_arrays([pa.array(anchor[which]), pa.array(ids[owner[which]]), pa.array(rows[owner[which]]), pa.array(start), binary], schema=PIECES)


def combined(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of PIECES with a column ``to``, set in stretches known to repeat a smaller id of the same batch.

    Such a stretch needs no text and has its own id for an anchor, so that the
    rows of a frequent passage spread over all shards.
    """
    anchor, ids, rows, start = (pieces.column(c).to_numpy() for c in ("anchor", "id", "row", "start"))
    code = pieces["piece"].dictionary_encode().indices.to_numpy()
    first = np.full(len(code), np.iinfo(np.int64).max)
    np.minimum.at(first, code, ids)
    known = ids > first[code]
    end = start + pc.binary_length(pieces["piece"]).to_numpy()
    at = np.flatnonzero(known)
    i, r, a, b = ids[at], rows[at], start[at], end[at]
    new = np.append(True, (i[1:] != i[:-1]) | (r[1:] != r[:-1]) | (a[1:] > b[:-1]) | (a[1:] <= a[:-1]))[:len(at)]
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(at))[:len(low)] - 1
    rest = pieces.filter(pa.array(~known))
    columns = [pa.concat_arrays([rest.column(c), pa.array(more)]) for c, more in (("anchor", i[low]), ("id", i[low]), ("row", r[low]), ("start", a[low]))]
    columns += [pa.concat_arrays([rest["piece"], pa.nulls(len(low), pa.binary())]), pa.concat_arrays([pa.nulls(len(rest), pa.int64()), pa.array(b[high])])]
    return pa.RecordBatch.from_arrays(columns, [*PIECES.names, "to"])


def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order and rank of all suffixes that stop at ``ends`` (one end for each byte) and are ``depth`` bytes long at most.

    Larsson and Sadakane's refinement: suffixes sorted by their first bytes are
    sorted again, group by group, by the rank of what follows, which doubles the
    sorted length each time; groups of one are done.  Equal suffixes keep their
    places' order.
    """
    n = len(data)
    place, padded = np.arange(n), np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64))
    key = np.zeros(n, np.uint64)
    for k in range(7):  # seven letters of nine bits
        key = key << np.uint64(9) | np.where(place + k < ends, padded[k:k + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    first = np.flatnonzero(new)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, n)))
    done = 7
    while done < depth:
        size = np.diff(np.append(first, n))
        slots = np.flatnonzero(np.repeat(size > 1, size))
        if not len(slots):
            break
        own = order[slots]
        after = np.where(own + done < ends[own], rank[np.minimum(own + done, n - 1)] + 1, 0)
        both = rank[own] * (n + 1) + after
        again = np.argsort(both, kind="stable")
        order[slots], both = own[again], both[again]
        new = np.ones(n, bool)
        new[slots[1:]] = both[1:] != both[:-1]
        first = np.flatnonzero(new)
        rank[order] = np.repeat(first, np.diff(np.append(first, n)))
        done *= 2
    rank[order] = np.arange(n)
    return order, rank


def common_prefixes(data: np.ndarray, bounds: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """Length, up to ``most``, that each suffix shares with the one before it in order.

    Kasai's walk from left to right, in which the shared length falls by one at
    most from one suffix to the next, done in all pieces at the same time.
    """
    start, end = bounds[:-1], bounds[1:]
    stop = np.repeat(end, end - start)
    shared = np.zeros(len(data), np.int64)
    live, h = np.flatnonzero(end > start), np.zeros(len(start), np.int64)
    step = 0
    while len(live):
        i = start[live] + step
        j = np.where(rank[i] > 0, order[rank[i] - 1], -1)
        length = np.maximum(h[live] - 1, 0) * (j >= 0)
        grow = np.flatnonzero(j >= 0)
        while len(grow):
            a, b, c = i[grow], j[grow], length[grow]
            ok = (c < most) & (a + c < stop[a]) & (b + c < stop[b])
            ok[ok] = data[(a + c)[ok]] == data[(b + c)[ok]]
            grow = grow[ok]
            length[grow] += 1
        shared[i] = h[live] = length
        step += 1
        live = live[start[live] + step < end[live]]
    return shared


def first_holders(pieces: pa.Array, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece number, offset, least id of a piece with the same string) of every ``width``-byte string in the pieces."""
    data, bounds = text_bytes(pieces)
    stop = np.repeat(bounds[1:], np.diff(bounds))
    order, rank = suffix_array(data, stop, int(np.diff(bounds).max(initial=0)))
    shared = common_prefixes(data, bounds, order, rank, width)
    whole = order[order + width <= stop[order]]
    groups = np.flatnonzero(np.append(True, shared[whole[1:]] < width))[:len(whole)]
    owner = np.searchsorted(bounds, whole, "right") - 1
    least = np.minimum.reduceat(ids[owner], groups) if len(whole) else ids[:0]
    return owner, whole - bounds[owner], np.repeat(least, np.diff(np.append(groups, len(whole))))


def repeats(shard: pa.Table, width: int) -> tuple[pd.DataFrame, pa.Table]:
    """Repeated stretches (id, row, from, to) of a shard's pieces, and the distinct pieces of its last anchor.

    shard: rows of PIECES in order of anchor and id; those without a row only
    tell what earlier shards held.
    """
    coded = shard["piece"].combine_chunks().dictionary_encode()
    code, distinct = coded.indices.to_numpy(), coded.dictionary
    anchor, ids = shard["anchor"].to_numpy(), shard["id"].to_numpy()
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, code, ids)
    home = np.zeros(len(distinct), np.int64)
    home[code] = anchor
    # A piece alone under its anchor has nothing to be compared with.
    _, inverse, count = np.unique(home, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[inverse] > 1)
    rows = pd.DataFrame({"code": code, "id": ids, "row": pc.fill_null(shard["row"], 0).to_numpy(), "start": shard["start"].to_numpy(),
                         "size": pc.binary_length(shard["piece"]).to_numpy(), "mine": shard["row"].is_valid().to_numpy()})
    rows = rows[rows.mine]
    later = rows[rows.id > first[rows.code]]
    out = [pd.DataFrame({"id": later.id, "row": later.row, "from": later.start, "to": later.start + later["size"]})]
    if len(several):
        owner, offset, least = first_holders(distinct.take(pa.array(several)), first[several], width)
        known = least < first[several][owner]
        found = pd.DataFrame({"code": several[owner[known]], "offset": offset[known]}).sort_values(["code", "offset"])
        new = (found.code != found.code.shift()) | (found.offset != found.offset.shift() + 1)
        runs = found.groupby(new.cumsum()).agg(code=("code", "first"), low=("offset", "first"), high=("offset", "last"))
        part = rows[rows.id == first[rows.code]].merge(runs, on="code")
        out.append(pd.DataFrame({"id": part.id, "row": part.row, "from": part.start + part.low, "to": part.start + part.high + width}))
    last = np.unique(code[anchor == anchor[-1]])
    none = pa.nulls(len(last), pa.int64())
    carried = pa.Table.from_arrays([pa.array(np.full(len(last), anchor[-1])), pa.array(first[last]), none, pa.array(np.zeros(len(last), np.int64)), distinct.take(pa.array(last))], schema=PIECES)
    return pd.concat(out), carried


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without the bytes that repeat an earlier document.

    A byte goes if a ``width``-byte string over it also occurs in a document
    with a smaller id.  kept: the remaining UTF-8 bytes.  A null text is empty;
    rows with a null id come last and rows with equal ids do not count as
    earlier than each other; every row stays.
    """
    last = np.iinfo(np.int64).max
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(last)).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = source.withColumn("row", F.xxhash64("id", "text"))

    keys = texts.select("id", "row", F.octet_length("text").cast("long").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    salted = firsts.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    keys = keys.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int")).join(salted, ["digest", "salt"], "left").withColumn("copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES):
                anchor, owner, _, _ = anchors(*text_bytes(batch.column(1).slice(a, b - a)), width)
                ids = batch.column(0).slice(a, b - a).to_numpy()[owner]
                order = np.lexsort((ids, anchor))
                anchor, ids = anchor[order], ids[order]
                change = np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]
                new = change | np.append(True, ids[1:] != ids[:-1])[:len(ids)]
                anchor, ids, change = anchor[new], ids[new], change[new]
                # Between the least and the greatest id of a slice, an anchor is known to be shared.
                between = ~change & ~np.append(change[1:], True)[:len(change)]
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids), pa.array(ids, mask=~between)], ["anchor", "id", "apart"])

    everywhere = Window.partitionBy("anchor", "apart")
    shared = (source.select("id", "text").mapInArrow(anchored, "anchor long, id long, apart long")
              .withColumns({"low": F.min("id").over(everywhere), "high": F.max("id").over(everywhere)}).where("low < high or apart is not null"))
    # Dealt out as plain rows, which are smaller than lists of one.
    none = F.lit(None).cast("long")
    facts = shared.select("id", "anchor", none.alias("row"), none.alias("copy")).unionAll(keys.select("id", none, "row", F.when(F.col("copy"), F.col("row"))))
    places = facts.repartition("id").groupBy("id").agg(F.collect_list("anchor").alias("anchors"), F.count("row").alias("rows"), F.collect_set("copy").alias("copies"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(a, b - a)
                yield combined(pieces_of(*text_bytes(part.column(2)), part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(3), width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, carried = [], 0, PIECES.empty_table()

        def shard() -> pa.RecordBatch:
            nonlocal held, size, carried
            found, carried = repeats(pa.concat_tables([carried, pa.Table.from_batches(held, PIECES)]), width)
            held, size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(found[c].to_numpy(np.int64)) for c in ("id", "row", "from", "to")], ["id", "row", "from", "to"])

        for batch in batches:
            known = batch.column(5).is_valid()
            yield pa.RecordBatch.from_arrays([batch.filter(known).column(c) for c in (1, 2, 3, 5)], ["id", "row", "from", "to"])
            batch = batch.filter(pc.invert(known)).select(PIECES.names).cast(PIECES)
            if not len(batch):
                continue
            held.append(batch)
            size += batch.nbytes
            if size >= SHARD_BYTES:
                yield shard()
        if held:
            yield shard()

    # The document id goes along, as in the last join, so that Spark deals the texts out once for both.
    # Row keys are needed, and cost space, only where rows share an id.
    own = F.when(F.col("rows") > 1, F.col("row")).otherwise(0).alias("row")
    candidates = texts.join(places, "id").where(~F.array_contains("copies", F.col("row"))).select("id", own, "text", "anchors", "doc_id")
    pieces = candidates.mapInArrow(cut, "anchor long, id long, row long, start long, piece binary, to long")
    found = pieces.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(search, "id long, row long, `from` long, `to` long")
    found = found.unionAll(keys.where(F.col("copy") & (F.col("size") >= width)).select("id", "row", F.lit(0).cast("long"), "size"))
    stretches = found.groupBy("id").agg(F.collect_list(F.struct("row", "from", "to")).alias("stretches"))

    @arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def without(column: pa.Array, rows: pa.Array, stretches: pa.Array) -> pa.Array:
        out = []
        for whole, row, own in zip(column, rows.to_pylist(), stretches):
            whole, kept, at, spans = whole.as_py().encode(), [], 0, 0
            own = sorted((s["from"], s["to"]) for s in own.as_py() or () if s["row"] in (0, row))
            for start, end in own:
                if start > at or not spans:
                    kept.append(whole[at:start])
                    spans += 1
                at = max(at, end)
            kept = b"".join([*kept, whole[at:]])
            out.append({"n_bytes": len(whole), "n_removed": len(whole) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return texts.join(stretches, "id", "left").select("doc_id", without("text", "row", "stretches").alias("_out")).select("doc_id", "_out.*")

