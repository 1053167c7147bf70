import random

import numpy as np
import pyarrow as pa

from tallyflow.llm import passages


def by_hand(rows, width):
    seen = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - width + 1):
            s = data[k:k + width]
            seen[s] = min(seen.get(s, 1 << 62), i if i is not None else 1 << 61)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - width + 1):
            if seen[data[k:k + width]] < (i if i is not None else 1 << 61):
                gone[k:k + width] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
        out.append((i, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out, key=str)


def test_holders_equal_brute_force():
    rng = random.Random(2)
    pieces = ["".join(rng.choices("ab\0", [9, 9, 1], k=rng.randint(3, 40))).encode() for _ in range(300)]
    ids = np.array(rng.choices(range(50), k=300))
    owner, offset, least = passages.first_holders(pa.array(pieces), ids, 6)
    want = {}
    for p, i in zip(pieces, ids):
        for k in range(len(p) - 5):
            want[p[k:k + 6]] = min(want.get(p[k:k + 6], 99), i)
    assert len(owner) == sum(max(0, len(p) - 5) for p in pieces)
    assert all(want[pieces[p][k:k + 6]] == low for p, k, low in zip(owner, offset, least))


def test_removed_bytes_equal_brute_force(spark):
    # Made-up documents that share passages, cut at any byte.
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeéß日", k=rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(rng.randint(8, 60)) for _ in range(12)]
    rows = [(i * 37 % 211, " ".join(rng.choice([text(5), rng.choice(shared)[rng.randint(0, 9):]]) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    rows += [(300, None), (301, ""), (302, "x" * 49), (303, "x" * 50), (304, "x" * 3000), (305, "ab" * 900), (306, "ab" * 40), (None, shared[0]), (None, shared[0]), rows[3], (rows[4][0], rows[5][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as row", "3 as anchor")
    want = by_hand(rows, 50)
    assert sum(w[2] > 0 for w in want) > 80
    assert sorted((tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in passages.drop_repeated_passages(df).collect()), key=str) == want
    assert passages.drop_repeated_passages(df.limit(0)).count() == 0


def test_shards_of_one_anchor_know_earlier_ones():
    piece = [b"0123456789abcdef" + bytes([97 + i % 5]) * 44 for i in range(20)]
    table = pa.Table.from_arrays([pa.array([7] * 20), pa.array(range(20)), pa.array([2**62 + i for i in range(20)]), pa.array([0] * 20), pa.array(piece)], schema=passages.PIECES)
    first, carried = passages.repeats(table.slice(0, 5), 50)
    later, _ = passages.repeats(pa.concat_tables([carried, table.slice(5)]), 50)
    whole, _ = passages.repeats(table, 50)
    assert len(carried) == 5 and len(whole) >= 15
    assert sorted([*first["row"], *later["row"]]) == sorted(whole["row"])
