import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tallyflow.llm.arrays import slices
from tallyflow.llm.lines import SLICE_BYTES, allowed_edits, close, drop_repeated_lines, line_anchors, line_keys, within_edits, within_limits


def distance(a, b):
    a, b = a.encode(), b.encode()
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, n):
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é", "ab"]) + text[at + rng.randint(0, 1):]
    return text


def test_banded_distance_equals_the_full_table():
    rng = random.Random(6)
    left = ["".join(rng.choices("abé", k=rng.randint(0, 60))) for _ in range(1500)]
    right = [edited(rng, x, rng.randint(0, 5)) for x in left]
    for edits in (1, 2, 4):
        got = within_edits(pa.array(left), pa.array(right), edits)
        assert got.tolist() == [distance(a, b) <= edits for a, b in zip(left, right)]
        assert got.tolist() == [close(a.encode(), b.encode(), edits) for a, b in zip(left, right)]


def test_pairs_compared_together_equal_the_full_table():
    # Lines made up for the test: few letters, of very different lengths, and copies with a few edits.
    rng = random.Random(7)
    left = ["".join(rng.choices("abcé", k=rng.choice([0, 1, 9, 40, 90, 150]))) for _ in range(700)]
    right = [edited(rng, x, rng.randint(0, 12)) if i % 5 else rng.choice(left) for i, x in enumerate(left)]
    limits = np.array([rng.choice([0, 1, 3, 8, 15]) for _ in left])
    got = within_limits(pa.array(left), pa.array(right), limits).tolist()
    assert got == [distance(a, b) <= n for a, b, n in zip(left, right, limits)]
    assert 100 < sum(got) < 600
    assert within_limits(pa.array([], pa.string()), pa.array([], pa.string()), limits[:0]).tolist() == []


def test_near_lines_share_one_of_few_keys():
    # Lines made up for the test: two letters only, and copies with a few edits.
    rng = random.Random(3)
    left = ["".join(rng.choices("ab", k=rng.randint(3, 140))) for _ in range(1000)]
    for edits in (1, 2, 3):
        right = [edited(rng, x, rng.randint(1, edits)) for x in left]
        found = []
        for side in (left, right):
            keys = [set() for _ in side]
            for key, number, at in line_keys(pa.array(side), edits):
                for k, n, a in zip(key.tolist(), number.tolist(), at.tolist()):
                    keys[n].add((k, a))
            found.append(keys)
        for a, b, first, second in zip(left, right, *found):
            if distance(a, b) <= edits:
                behind = len(a.encode()) - len(b.encode())
                assert any(k == l and abs(x - y) + abs(behind - x + y) <= edits for k, x in first for l, y in second)
        if edits == 2:
            assert sum(map(len, found[0])) < 6 * len(left)


def test_anchors_take_little_memory():
    # Lines made up for the test: random letters.
    rng = random.Random(2)
    column = pa.array(["".join(rng.choices("abcdefgh ", k=400)) for _ in range(3000)])
    tracemalloc.start()
    found = sum(len(key) for a, b in slices(column, SLICE_BYTES) for key, _, _ in line_anchors(column.slice(a, b - a), 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 3000 and peak < 30e6


def test_lines_equal_brute_force(spark):
    # Lines made up for the test: random letters, copies and copies with a few edits.
    rng = random.Random(8)
    pool = ["".join(rng.choices("abcdefgh ", k=rng.randint(10, 60))) for _ in range(40)]
    pool += [edited(rng, x, rng.randint(1, 3)) for x in pool for _ in range(2)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for i in range(40)] + [(90, None), (91, ""), (92, "\n\n"), (93, "z" * 50000), (94, "z" * 50001)]
    df = spark.createDataFrame(rows[::-1] + rows[3:5], "doc_id long, text string").selectExpr("*", "1 as line", "2 as removed_lines", "'c' as content")
    seen, want = [], {}
    for i, text in rows:
        keep = []
        for x in (text or "").split("\n"):
            if len(x) < 20:
                if x not in seen or not x.strip():
                    keep.append(x)
                seen.append(x)
                continue
            if not any(len(y) >= 20 and abs(len(x) - len(y)) < 5 and (x == y or len(x) < 99 and distance(x, y) <= allowed_edits(max(len(x.encode()), len(y.encode())), 2) or len(x) > 99) for y in seen):
                keep.append(x)
            seen.append(x)
        want[i] = None if text is None else "\n".join(keep)
    got = drop_repeated_lines(df, min_chars=20).collect()
    assert len(got) == len(rows) + 2 and {r["doc_id"]: r["text"] for r in got} == want
    assert sum(r["removed_lines"] for r in got) > 40
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_repeat_exactly(spark):
    rows = [(1, "All rights reserved.\n\n{\n  a = 1\n}\nÉté"), (2, "All rights reserved\n\n{\n  a = 1\n}\nAll rights reserved."), (3, "Été\n----\n----\n7\n7")]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("All rights reserved\n\n{\n}", 2), 3: ("----\n----\n7", 2)}


def test_long_lines_with_a_replaced_word_go(spark):
    # Lines made up for the test: random words, and copies with one or two words replaced.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    lines = [[word() for _ in range(n)] for n in range(20, 120)]
    copies = [[word() if i in (n // 5, n // 2)[:1 + n % 2] else w for i, w in enumerate(x)] for n, x in enumerate(lines, 20)]
    rows = [(i, " ".join(x)) for i, x in enumerate(lines + copies)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in got if r["removed_lines"]) == list(range(100, 200))


def test_the_plan_names_the_texts_of_the_lines_a_few_times_only(spark):
    # Spark's driver keeps every join of a plan in memory.
    rows = [(i, f"a line of text that documents have in common, number {i % 3}") for i in range(6)]
    plan = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") < 40
