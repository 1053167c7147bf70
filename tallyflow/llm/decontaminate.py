"""Find test items inside training texts, also when copies were edited.

All word n-grams of the items seed the search: where a text holds one, the item
is aligned with the words around it by Smith-Waterman, and the score per word of
the item tells copies from chance.  Frequent n-grams meet many texts by chance;
a cheap upper bound of the score spares those the alignment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyflow.llm.arrays import SubstringHashes, mixed, slices, text_bytes, words

SLICE_BYTES = 1 << 20
ALIGN_CELLS = 1 << 21
#: Pairs of a text and an item that are looked at together.
PAIRS = 1 << 18
#: Slots of the hashed set of words that each item has.
SLOTS = 1024
SLACK = 16
LEAKS = "array<struct<item_id:string,score:double>>"
#: ASCII characters other than letters and digits separate words.
PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the n + 1 bounds of the texts among them."""
    data, bounds = text_bytes(column)
    data = PLAIN[data]
    starts, ends, owner = words(data, bounds)
    return SubstringHashes(data).of(starts, ends), np.append(0, np.cumsum(np.bincount(owner, minlength=len(column))))


def _grams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram that stays inside its text, and the place of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        joined = mixed(joined * np.uint64(31) + hashes[k:len(hashes) - n + 1 + k])
    crosses = np.zeros(len(hashes) + 1, bool)
    for k in range(1, n):
        crosses[np.maximum(bounds[1:-1] - k, 0)] = True
    places = np.flatnonzero(~crosses[:len(joined)])
    return joined[places], places


@dataclass
class Items:
    """A block of test items: their word hashes, a bit set of them per item, and the n-grams, sorted by hash."""

    ids: list
    hashes: np.ndarray
    bounds: np.ndarray
    known: np.ndarray
    n: int
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None], n: int) -> Items:
        hashes, bounds = _word_hashes(pa.array(texts, pa.string()))
        grams, places = _grams(hashes, bounds, n)
        order = np.argsort(grams, kind="stable")
        known, slot = np.zeros((len(ids), SLOTS // 8), np.uint8), hashes % np.uint64(SLOTS)
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        np.bitwise_or.at(known, (owner, slot >> np.uint64(3)), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
        return cls(ids, hashes, bounds, known, n, grams[order], places[order])

    def found(self, grams: np.ndarray) -> np.ndarray:
        """Numbers of those n-grams that some item has."""
        known = np.zeros(1 << 20, bool)
        known[self.grams & np.uint64((1 << 20) - 1)] = True
        likely = np.flatnonzero(known[grams & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.grams, grams[likely]), max(len(self.grams) - 1, 0))
        return likely[self.grams[at] == grams[likely]] if len(self.grams) else likely[:0]


def align(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each item row with its text row: 1 a match, -1 a change, a word more or a word less.

    Rows are padded with zeros in ``item`` and ones in ``text``, which match nothing.
    """
    place = np.arange(text.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(item), text.shape[1] + 1), np.int32)
    best = np.zeros(len(item), np.int32)
    for k in range(item.shape[1]):
        above = row - 1
        above[:, 1:] = np.maximum(above[:, 1:], row[:, :-1] + np.where(text == item[:, k:k + 1], 1, -1))
        row = np.maximum.accumulate(np.maximum(above, 0) + place, axis=1) - place
        best = np.maximum(best, row.max(axis=1))
    return best


def _padded(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, blank: int) -> np.ndarray:
    at = starts[:, None] + np.arange((ends - starts).max())
    return np.where(at < ends[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(blank))


def _within_reach(items: Items, hashes: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A score that no alignment of each item with its stretch of text exceeds.

    A word that the item has adds 1 at most and any other word inside the
    alignment costs 1, so the best sum over neighbouring words is a limit.
    """
    best = np.zeros(len(item), np.int32)
    total, low = best.copy(), best.copy()
    slot = (hashes % np.uint64(SLOTS)).astype(np.int32)
    for k in range(int((stop - start).max(initial=0))):
        word = slot[np.minimum(start + k, len(slot) - 1)]
        has = (items.known[item, word >> 3] >> (word & 7).astype(np.uint8) & 1).astype(bool) & (start + k < stop)
        total += np.where(has, 1, -1).astype(np.int32)
        np.minimum(low, total, out=low)
        np.maximum(best, total - low, out=best)
    return best


def scores(column: pa.Array, items: Items, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, item number, score per item word) of pairs that share an n-gram and may reach ``least``; a pair can come twice."""
    hashes, bounds = _word_hashes(column)
    grams, places = _grams(hashes, bounds, items.n)
    hit = items.found(grams)
    low, high = (np.searchsorted(items.grams, grams[hit], side) for side in ("left", "right"))
    ahead, begin = np.append(0, np.cumsum(high - low)), 0
    while begin < len(hit):
        end = max(begin + 1, int(np.searchsorted(ahead, ahead[begin] + PAIRS, "right")) - 1)
        yield _aligned(items, hashes, bounds, places[hit[begin:end]], low[begin:end], high[begin:end], least)
        begin = end


def _aligned(items: Items, hashes: np.ndarray, bounds: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray,
             least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``scores`` of the n-grams at these places of the texts, which are numbers low to high of the items' n-grams."""
    here = np.repeat(places, high - low)
    seed = items.places[np.repeat(low, high - low) + np.arange(len(here)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
    text = np.searchsorted(bounds, here, "right") - 1
    item = np.searchsorted(items.bounds, seed, "right") - 1
    shift = (here - (seed - items.bounds[item])) // SLACK * SLACK
    order = np.lexsort((shift, item, text))
    text, item, shift = text[order], item[order], shift[order]
    new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0))
    text, item, shift = text[new], item[new], shift[new]
    size = items.bounds[item + 1] - items.bounds[item]
    start, stop = np.maximum(shift - SLACK, bounds[text]), np.minimum(shift + size + 2 * SLACK, bounds[text + 1])
    live = np.flatnonzero(_within_reach(items, hashes, item, start, stop) / size >= least)
    live = live[np.argsort(size[live], kind="stable")]
    text, item, start, stop, size = text[live], item[live], start[live], stop[live], size[live]
    out, at = np.zeros(len(text)), 0
    while at < len(text):
        # As many pairs at once as fit the cells, the longest item counting for all of them.
        ahead = np.arange(1, len(text) - at + 1) * (size[at:] + 3 * SLACK)
        end = at + max(1, int(np.searchsorted(ahead, ALIGN_CELLS, "right")))
        i = item[at:end]
        out[at:end] = align(_padded(items.hashes, items.bounds[i], items.bounds[i + 1], 0), _padded(hashes, start[at:end], stop[at:end], 1)) / size[at:end]
        at = end
    return text, item, out


def item_blocks(benchmark: DataFrame, item_id: str, text: str, n: int, limit: int = 32 << 20) -> Iterator[Items]:
    """The test items in blocks of about ``limit`` characters, fetched one after another."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.lower(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= limit:
            yield Items.of(ids, texts, n)
            ids, texts, held = [], [], 0
    if ids:
        yield Items.of(ids, texts, n)


def _leaks(items: Broadcast, least: float) -> Callable[[Column], Column]:
    """The vectorized function that lists the items of one block in each text."""
    @arrow_udf(LEAKS)
    def of(column: pa.Array) -> pa.Array:
        leaks: list[dict] = [{} for _ in range(len(column))]
        for a, b in slices(column, SLICE_BYTES):
            for found in scores(column.slice(a, b - a), items.value, least):
                for t, i, s in zip(*(x.tolist() for x in found)):
                    if s >= least:
                        leaks[a + t][i] = max(s, leaks[a + t].get(i, 0.0))
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("score", pa.float64())]))
        return pa.array([[{"item_id": items.value.ids[i], "score": s} for i, s in sorted(own.items())] for own in leaks], kind)

    return of


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               n: int = 3, least: float = 0.4, name: str = "leaks") -> DataFrame:
    """Add an array of (item_id, score) to each text: the test items that it holds, exactly or edited.

    score: alignment score by words of the item, 1.0 for an exact copy; pairs
    under ``least`` are left out.  Case and punctuation do not count.  The
    benchmark is a stated set of queries and is sent to the workers in blocks of
    bounded size.  A copy is found if it kept ``n`` words in a row.  Null texts
    hold nothing; null items and items of fewer than ``n`` words are never
    found; without items the arrays are empty.
    """
    found = [F.array().cast(LEAKS)]
    for block in item_blocks(benchmark, item_id, item_text, n):
        items = docs.sparkSession.sparkContext.broadcast(block)
        found.append(_leaks(items, least)(F.lower(F.col(text))))
    return docs.withColumn(name, F.concat(*found))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", **options) -> DataFrame:
    """(doc_id, item_id, score): each training document with each test item that it holds."""
    marked = mark_leaks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), benchmark, item_id=item_id, **options)
    kind = benchmark.schema[item_id].dataType
    return marked.select("doc_id", F.inline("leaks")).withColumn("item_id", F.col("item_id").cast(kind))
