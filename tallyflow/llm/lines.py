"""Remove lines that repeat an earlier line of the corpus, also with a few edits.

Two lines within ``max_edits`` edits share at least one of the
``max_edits + 1`` segments of the shorter one, almost in place.  Lines of about
the same length are cut alike, so a few pieces of each are enough for near
lines to meet.

Lines of ``LONG`` bytes or more may differ by a tenth of their length.  That many
edits would need too many segments, so these lines meet by anchors: the least
hash of a substring in every window.  Lines that have an unbroken stretch of a
window in common, about a third of the shortest line of their size class, share
an anchor wherever the stretch lies.

Lines that share a key are compared with the earliest line of that key first, so
a large group of near copies needs few comparisons.  Pairs are verified by their
edit distance on bit vectors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyflow.llm.arrays import SubstringHashes, mixed, slices, text_bytes
from tallyflow.session import work_dir

#: Text that a task works on at once: its hashes fit a processor's cache and take little memory.
SLICE_BYTES = 1 << 18
#: Lines are cut alike if their lengths are between the same multiples of this many bytes.
CLASS = 8
#: Bytes from which on the limit of edits grows with the line.
LONG = 128
#: Pairs of lines that are compared at once, and the distance from which on they count as far apart.
ABREAST, FAR = 512, 250
#: A letter or digit: any character but ASCII signs, white space and controls.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def line_keys(column: pa.Array, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(key, line number, place) of the pieces of the lines, cut alike for all lines of about the same length.

    Of the ``edits + 1`` segments of a line one is whole in a near line, with as
    many edits before it as there are segments, and at most the rest behind it.  It
    is counted from the nearer end, so it may have moved by the fewer of these two.
    Each line has a piece of it at every place from none to that many bytes on: of
    two lines that are moved against each other, one has at its first place what
    the other has further on.  Lines that may be near a longer line of the next
    class have its pieces as well.
    """
    data, bounds = text_bytes(column)
    hashes, starts, length = SubstringHashes(data), bounds[:-1], np.diff(bounds)
    moves = [min(i, edits - i) for i in range(edits + 1)]
    of_length = lambda n: np.where(n < 2 * CLASS, n, n // CLASS * CLASS)
    for longer in range(edits + 1):
        lowest = of_length(length + longer)
        number = np.flatnonzero((lowest > of_length(length + longer - 1)) | (longer == 0))
        begin, size, lowest = starts[number], length[number], lowest[number]
        piece = np.maximum(0, (lowest - edits - sum(moves)) // (edits + 1))
        for i, most in enumerate(moves):
            left = i <= edits // 2
            before = i * piece + sum(moves[:i]) if left else size - (edits + 1 - i) * piece - sum(moves[i + 1:])
            salt = mixed((lowest * (edits + 1) + i).astype(np.uint64))
            for move in range(most + 1):
                at = np.clip(before + (move if left else -move), 0, size - piece)
                yield mixed(hashes.of(begin + at, begin + at + piece) + salt).view(np.int64), number, at

def line_anchors(column: pa.Array, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(key, line number, place) of the anchors of long lines, per size class: the power of two below the length.

    A line also has the anchors of the class below if a near line may be in it; the
    first class takes in the shorter lines that may be near one of its own.
    """
    length = np.diff(text_bytes(column)[1])
    shortest, first = length - np.maximum(edits, length // 10), LONG.bit_length() - 1
    for size in range(first, max(first + 1, int(length.max(initial=0)).bit_length())):
        low = LONG - allowed_edits(LONG, edits) if size == first else 1 << size
        number = np.flatnonzero((length >= low) & (shortest < 2 << size))
        if not len(number):
            continue
        data, bounds = text_bytes(column.take(pa.array(number)))
        window = max(1, ((1 << size) - edits) // (edits + 1))
        # Short pieces make few anchors, but must still be rare.
        piece = max(min(window, 20), window // 4)
        count = max(0, len(data) - piece + 1)
        hashes = SubstringHashes(data).of(slice(0, count), slice(piece, piece + count))
        # The place of a piece in the lower bits of its hash goes with it into the minimum.
        low = np.uint64((1 << 24) - 1)
        least, seen, wanted = hashes & ~low | np.arange(count, dtype=np.uint64) & low, 1, window - piece + 1
        while seen < wanted:
            step = min(seen, wanted - seen)
            least, seen = np.minimum(least[:-step], least[step:]), seen + step
        begin = np.arange(len(least))
        owner = np.repeat(np.arange(len(number)), np.diff(bounds))[:len(least)]
        new = begin + window <= np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
        # A piece that repeats at once, as in a line of one letter, is one anchor.
        new[1:] &= (least[1:] ^ least[:-1] > low) | (owner[1:] != owner[:-1])
        begin, owner = begin[new], owner[new]
        place = begin + ((least[new] & low).astype(np.int64) - begin) % (1 << 24)
        yield mixed(hashes[place] + np.uint64(size)).view(np.int64), number[owner], place - bounds[owner]


def allowed_edits(longer: int, edits: int) -> int:
    """The most edits between two near lines, by the bytes of the longer one."""
    return max(edits, longer // 10) if longer >= LONG else edits


def close(a: bytes, b: bytes, edits: int) -> bool:
    """Whether two byte strings are at most ``edits`` edits apart, for any number of edits."""
    if abs(len(a) - len(b)) > edits:
        return False
    for _ in range(2):
        # What both begin with goes, then what both end with.
        size = min(len(a), len(b))
        differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
        same = int(differ.argmax()) if differ.any() else size
        a, b = a[same:][::-1], b[same:][::-1]
    if not a or not b:
        return max(len(a), len(b)) <= edits
    counts = np.bincount(np.frombuffer(a, np.uint8), minlength=256) - np.bincount(np.frombuffer(b, np.uint8), minlength=256)
    if max(counts[counts > 0].sum(), -counts[counts < 0].sum()) > edits:
        return False
    places: dict[int, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, top = (1 << len(a)) - 1, len(a) - 1
    up, down, last = full, 0, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(letter, 0)
        level = ((same & up) + up ^ up | same | down) & full
        right_up, right_down = down | full & ~(level | up), level & up
        last += (right_up >> top & 1) - (right_down >> top & 1)
        if last - left > edits:
            return False
        right_up, right_down = (right_up << 1 | 1) & full, right_down << 1 & full
        up, down = right_down | full & ~(level | right_up), level & right_up
    return last <= edits


def within_edits(left: pa.Array, right: pa.Array, edits: int) -> np.ndarray:
    """Whether the UTF-8 bytes of each pair of texts are at most ``edits`` edits apart.

    A column of the distance table is kept as bit vectors of its vertical
    steps, cut to the band of 2 * edits + 1 rows around the diagonal, which
    moves down one row with every column.  Pairs whose least distance exceeds
    the limit are given up.
    """
    (a, a_bounds), (b, b_bounds) = text_bytes(left), text_bytes(right)
    n, m = np.diff(a_bounds), np.diff(b_bounds)
    near = np.zeros(len(n), bool)
    live = np.flatnonzero(np.abs(n - m) <= edits)
    one, width = np.uint64(1), 2 * edits + 1
    band = np.uint64((1 << width) - 1)
    a, b = np.append(a, np.uint8(0)).astype(np.int16), np.append(b, np.uint8(0)).astype(np.int16)
    # Bit k stands for row column - edits + k; the steps of rows 1 to edits of column 0 go up.
    up = np.full(len(live), (band >> np.uint64(edits + 1)) << np.uint64(edits + 1), np.uint64)
    down = np.zeros(len(live), np.uint64)
    last = np.full(len(live), edits)
    for column in range(int(m[live].max(initial=0)) + 1):
        done = m[live] == column
        if done.any():
            # From the band's lowest row up to the last row of the table.
            value = last[done].copy()
            for k in range(width - 1, 0, -1):
                below = column - edits + k > n[live[done]]
                bit = np.uint64(k)
                value -= below * ((up[done] >> bit & one).astype(np.int64) - (down[done] >> bit & one).astype(np.int64))
            near[live[done]] = value <= edits
            live, up, down, last = live[~done], up[~done], down[~done], last[~done]
        if not len(live):
            break
        same = np.zeros(len(live), np.uint64)
        letter = b[b_bounds[live] + column]
        for k in range(width):
            row = column - edits + k
            inside = (row >= 0) & (row < n[live])
            same |= (inside & (a[np.minimum(a_bounds[live] + max(row, 0), len(a) - 1)] == letter)).astype(np.uint64) << np.uint64(k)
        # The band moves down: its new lowest row begins with a step up.
        up, down = up >> one | one << np.uint64(width - 1), down >> one
        level = ((same & up) + up ^ up | same | down) & band
        right_up, right_down = (down | ~(level | up)) & band, level & up
        last = last + (level >> np.uint64(width - 1) & one == 0)
        right_up, right_down = right_up << one | one, right_down << one
        up, down = (right_down | ~(level | right_up)) & band, level & right_up & band
        if column % 16 == 15:
            on = last <= 3 * edits
            live, up, down, last = live[on], up[on], down[on], last[on]
    return near


def within_limits(left: pa.Array, right: pa.Array, edits: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 bytes of each pair of texts are at most that pair's number of edits apart, less than ``FAR``.

    Pairs of about the same size fill the distance table together, one diagonal from
    lower left to upper right after the other, within a band around the main diagonal.
    Pairs whose least distance exceeds their limit are given up.
    """
    (a, a_bounds), (b, b_bounds) = text_bytes(left), text_bytes(right)
    a, b = np.append(a, np.uint8(0)), np.append(b, np.uint8(0))
    n, m = np.diff(a_bounds), np.diff(b_bounds)
    near = np.zeros(len(n), bool)
    order = np.flatnonzero(np.abs(n - m) <= edits)
    order = order[np.argsort((n + m)[order])]
    for first in range(0, len(order), ABREAST):
        pairs = order[first:first + ABREAST]
        rows, columns, band = int(n[pairs].max()), int(m[pairs].max()), int(edits[pairs].max())
        # One pair per column; the right text runs backwards, so that a diagonal is a slice of both.
        down = a[np.clip(a_bounds[pairs] + np.arange(-1, rows)[:, None], 0, len(a) - 1)]
        back = b[np.clip(b_bounds[pairs] + np.arange(columns - 1, -2, -1)[:, None], 0, len(b) - 1)]
        # Row i of the table is row i + 1 of these.
        new, last, before = (np.full((rows + 3, len(pairs)), FAR, np.uint8) for _ in range(3))
        most, ends, done = np.full((band + 2, len(pairs)), FAR, np.uint8), (n + m)[pairs], 0
        last[1] = 0
        for diagonal in range(int(ends[-1]) + 1):
            low, high = max(0, diagonal - columns, (diagonal - band + 1) // 2), min(rows, diagonal, (diagonal + band) // 2) + 1
            if diagonal:
                cells = np.minimum(last[low:high], last[low + 1:high + 1], out=new[low + 1:high + 1])
                cells += 1
                changed = (down[low:high] != back[columns - diagonal + low:columns - diagonal + high]).view(np.uint8)
                changed += before[low:high]
                np.minimum(cells, changed, out=cells)
                np.minimum(cells, most[:high - low], out=cells)
                new[low] = new[high + 1] = FAR
                new, last, before = before, new, last
            while done < len(pairs) and ends[done] == diagonal:
                near[pairs[done]] = last[n[pairs[done]] + 1, done] <= edits[pairs[done]]
                done += 1
            if diagonal % 64 == 63:
                on = np.minimum(last[low:high + 2].min(axis=0), before[low:high + 2].min(axis=0)) <= edits[pairs]
                on[:done] = False
                if not on.any():
                    break
                if on.mean() < 0.7:
                    pairs, ends, done = pairs[on], ends[on], 0
                    down, back, new, last, before, most = (np.compress(on, x, axis=1) for x in (down, back, new, last, before, most))
    return near


def unlike(left: pa.Array, right: pa.Array, edits: np.ndarray) -> np.ndarray:
    """Whether two texts are surely more than ``edits`` edits apart: one edit changes four counts of letter pairs at most."""
    counts = []
    for column in (left, right):
        data, bounds = text_bytes(column)
        pairs = (data[:-1].astype(np.int64) * 37 + data[1:]) % 512
        owner = np.repeat(np.arange(len(column)), np.diff(bounds))[:-1]
        inside = np.ones(len(pairs), bool)
        inside[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))] - 1] = False
        counts.append(np.bincount(owner[inside] * 512 + pairs[inside], minlength=512 * len(column)).reshape(-1, 512))
    return np.abs(counts[0] - counts[1]).sum(axis=1) > 4 * edits

def _keys(docs: DataFrame, text: str, min_chars: int, edits: int) -> DataFrame:
    """(key, line, size, at) of all lines, dealt out by key; a slice of documents names a line that it repeats once."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0), SLICE_BYTES):
                whole = pc.list_flatten(pc.split_pattern(batch.column(0).slice(a, b - a), "\n"))
                whole = pc.unique(whole.filter(pc.greater_equal(pc.utf8_length(whole), min_chars)))
                size = pc.binary_length(whole)
                for keys, low, high in ((line_keys, 0, LONG + edits), (line_anchors, LONG - allowed_edits(LONG, edits), 1 << 31)):
                    lines = whole.filter(pc.and_(pc.greater_equal(size, low), pc.less(size, high)))
                    ids = np.array([xxhash.xxh64_intdigest(x, 42) for x in lines.cast(pa.binary()).to_pylist()], np.uint64).view(np.int64)
                    sizes = np.diff(text_bytes(lines)[1])
                    for key, number, at in keys(lines, edits):
                        columns = (key, ids[number], sizes[number].astype(np.int32), at.astype(np.int32))
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "line", "size", "at"])

    return docs.select(text).mapInArrow(of, "key long, line long, size int, at int").where("key is not null and line is not null").repartition("key")

def _may_be_near(other: Callable[[str], Column], edits: int) -> Column:
    """Whether a row (place, size, at) and another of the same key, of an earlier line, may be of near lines.

    With a stretch in common, the parts before it and the parts after it need an
    edit for each byte that they differ in length.
    """
    most = F.greatest(F.col("size"), other("size"))
    most = F.when(most >= LONG, F.greatest(F.lit(edits), F.floor(most / 10))).otherwise(edits)
    needed = F.abs(F.col("at") - other("at")) + F.abs(F.col("size") - F.col("at") - other("size") + other("at"))
    return (other("place") < F.col("place")) & (needed <= most)


def _marked(shared: DataFrame, edits: int) -> DataFrame:
    """Rows (key, line, size, at, place) of keys that several lines share, with whom to compare the line.

    ``others`` are earlier lines that the line is compared with first: the earliest
    of the key, and the earliest of about its own length that have the key in about
    the same place.  ``more`` tells whether the row has to be compared with rows of
    the key besides its earliest, should the line still be open then.
    """
    row = F.struct("place", "line", "size", "at")
    # Cells a sixteenth to a thirty-second of a line wide; the second time they are moved by half.
    width = F.greatest(F.pow(F.lit(2.0), F.floor(F.log2("size")) - 4), F.lit(1.0))
    cells = [[F.floor(F.col(c) / width + moved) for c in ("size", "at")] for moved in (0, 0.5)]
    of_key = Window.partitionBy("key")
    rows = shared.withColumns({f"_first{i}": F.min(row).over(Window.partitionBy("key", *cell)) for i, cell in enumerate([[], *cells])} | {"_last": F.max("place").over(of_key)})
    later = row > F.col("_first0")
    near = F.filter(F.array("_first0", "_first1", "_first2"), lambda first: _may_be_near(lambda c: first[c], edits))
    others = F.array_distinct(F.transform(near, lambda first: first["line"]))
    return rows.select(*shared.columns, others.alias("others"), (later & F.max(later & (F.col("place") < F.col("_last"))).over(of_key)).alias("more"))


def _near(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """The lines of those pairs that are within the edits."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left_content"), batch.column("right_content")
            size = np.maximum(np.diff(text_bytes(left)[1]), np.diff(text_bytes(right)[1]))
            most, near = np.where(size < LONG, edits, np.maximum(edits, size // 10)), np.zeros(len(batch), bool)
            short, great = size < LONG, most >= FAR
            for some, compare in ((short, lambda a, b, _: within_edits(a, b, edits)), (~short & ~great, within_limits)):
                near[some] = compare(left.filter(pa.array(some)), right.filter(pa.array(some)), most[some])
            for i in np.flatnonzero(great).tolist():
                pair = left.slice(i, 1), right.slice(i, 1)
                near[i] = not unlike(*pair, most[i:i + 1])[0] and close(*(x[0].as_py().encode() for x in pair), int(most[i]))
            yield batch.select(["line"]).filter(pa.array(near))

    # Both sides rename the same columns, so that Spark deals the texts out once for both joins.
    left, right = (lines.select(F.col("line").alias(f"{side}_line"), F.col("content").alias(f"{side}_content")) for side in ("left", "right"))
    texts = pairs.join(left, F.col("line") == F.col("left_line")).join(right, F.col("other") == F.col("right_line"))
    return texts.select("line", "left_content", "right_content").mapInArrow(verify, "line long").distinct()


def _repeating(marked: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Lines that are near an earlier one, from the rows of :func:`_marked`.

    Every line is first compared with its few ``others`` only: of a large group of
    near copies, that settles nearly all.  Lines still open are compared with all
    earlier lines of their keys.
    """
    settled = _near(marked.select("line", F.explode("others").alias("other")).distinct(), lines, edits)
    rest = marked.where("more")
    earlier = rest.select("key", *[F.col(c).alias(n) for c, n in (("line", "other"), ("size", "_size"), ("at", "_at"), ("place", "_place"))])
    pairs = rest.join(settled, "line", "left_anti").join(earlier, "key").where(_may_be_near(lambda c: F.col(f"_{c}"), edits) & ~F.array_contains("others", F.col("other")))
    return settled.union(_near(pairs.select("line", "other").distinct(), lines, edits))


def _contents(docs: DataFrame, text: str, places: DataFrame) -> DataFrame:
    """(line, content) of the lines at these places, read from their documents."""
    by_row = places.groupBy(F.col("place._row").alias("_row")).agg(F.collect_list(F.struct("place._at", "line")).alias("_places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(text), SLICE_BYTES):
                found = [(p["line"], lines[p["_at"]]) for whole, places in zip(batch.column(text).slice(a, b - a).to_pylist(), batch.column("_places").slice(a, b - a).to_pylist())
                         for lines in (whole.split("\n"),) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["line", "content"])

    # All columns go along, as in the last join, so that Spark deals the documents out once for all joins.
    return docs.join(by_row, "_row").mapInArrow(read, "line long, content string")

def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = 2, min_chars: int = 32) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, and the number of them as ``removed_lines``.

    A line goes if the same line comes earlier: in a document with a smaller id,
    or higher up.  A line of ``min_chars`` characters or more also goes if an
    earlier one is at most ``max_edits`` edits (on UTF-8 bytes) from it, or, for
    lines of ``LONG`` bytes or more, a tenth of the longer one's bytes, if the two
    have an unbroken stretch of about a third of the line in common.  Shorter lines without a letter or digit stay, as they only set out the text: blank
    lines, braces, rules.  The order of lines and all rows stay; a null text stays
    null; rows alike in id and text are one document and stay alike.  Documents
    with a null id come first.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.col(doc_id), F.col(text)))
    parts = rows.select(F.col(doc_id).alias("_id"), "_row", F.posexplode(F.split(text, "\n")).alias("_at", "_line"))
    parts = parts.where((F.length("_line") >= min_chars) | F.col("_line").rlike(LETTER))
    places = parts.groupBy(F.xxhash64("_line").alias("line")).agg(F.min(F.struct("_id", "_row", "_at")).alias("place"))
    keys = _keys(docs, text, min_chars, max_edits)
    # Asking for all columns, and for no nulls, as the joins below do, lets Spark deal the keys out once for both;
    # a semi-join would be moved ahead of that exchange.
    several = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.min(F.least("size", "at")).alias("least")).where("low < high and least >= 0").select("key")
    # Few keys are shared: as a hash table they spare sorting all the others.
    shared = keys.join(several.hint("shuffle_hash"), "key").distinct().join(places, "line")
    path = work_dir(docs.sparkSession, "shared_lines")
    _marked(shared, max_edits).write.mode("overwrite").parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    lines = _contents(rows, text, marked.select("line", "place").distinct())
    later = _repeating(marked, lines, max_edits)
    kept = places.join(later, "line", "left_anti").groupBy(F.col("place._row").alias("_row")).agg(F.collect_list("place._at").alias("_kept"))

    @arrow_udf("struct<text:string,removed:long>")
    def rebuilt(column: pa.Array, kept: pa.Array) -> pa.Array:
        texts, removed, letter = [], [], re.compile(LETTER).search
        for a, b in slices(column, SLICE_BYTES):
            new = []
            for whole, places in zip(column.slice(a, b - a).to_pylist(), kept.slice(a, b - a).to_pylist()):
                places, old = set(places or ()), (whole or "").split("\n")
                left = [x for i, x in enumerate(old) if i in places or len(x) < min_chars and not letter(x)]
                new.append(None if whole is None else "\n".join(left))
                removed.append(len(old) - len(left))
            texts.append(pa.array(new, pa.string()))
        texts = pa.chunked_array(texts, pa.string()).combine_chunks()
        return pa.StructArray.from_arrays([texts, pa.array(removed, pa.int64())], ["text", "removed"])

    joined = rows.join(kept, "_row", "left").withColumn("_new", rebuilt(F.col(text), F.col("_kept")))
    return joined.select(*[F.col("_new.text").alias(text) if c == text else F.col(c) for c in docs.columns if c != "removed_lines"], F.col("_new.removed").alias("removed_lines"))
