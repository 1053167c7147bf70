import random
import re

import numpy as np
import xxhash

from tallyflow.llm.simhash import bucket_links, drop_near_duplicates, near_duplicate_groups


def simhash(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, radius=2):
    prints = [simhash(t) for _, t in rows]
    seen, label = set(), {}
    for i in range(len(rows)):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            a = todo.pop()
            new = {b for b in range(len(rows)) if b not in group and (prints[a] ^ prints[b]).bit_count() <= radius}
            group |= new
            todo += new
        seen |= group
        name = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        label.update(dict.fromkeys(group, name))
    return sorted(((rows[i][0], f"{prints[i]:016x}", label[i]) for i in range(len(rows))), key=str)


def test_groups_equal_brute_force(spark):
    # Word salads made up for the test, some of them edited copies.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéß日", k=rng.randint(1, 6)))
    long = [word() for _ in range(3000)]
    texts = [" ".join(long), " ".join([*long[:-1], "other"]), " ".join([*long[1:], "end"])]
    texts += [" ".join(word() for _ in range(rng.randint(1, 8))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "One", "two words", "Two  words\n", "a b c", "a\tb\x0bc", "A B C"] + texts[3:9]
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(None, "a b c"), (None, "nobody else"), (5, texts[0]), (5, texts[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as component_id", "3 as src")
    got = sorted((tuple(r) for r in near_duplicate_groups(df).collect()), key=str)
    assert got == groups(rows)
    kept = [r["doc_id"] for r in drop_near_duplicates(df).collect()]
    assert sorted(kept, key=str) == sorted({name for _, _, name in got}, key=str)
    assert near_duplicate_groups(df.limit(0)).collect() == []


def test_bucket_links_of_large_and_small_buckets():
    rng = np.random.default_rng(3)
    buckets = [np.unique(rng.integers(0, 1 << 12, n).astype(np.uint64)) for n in (2, 3, 64, 65, 300, 2, 700)]
    bounds = np.append(0, np.cumsum([len(b) for b in buckets]))
    for radius in (1, 2, 3):
        a, b = bucket_links(np.concatenate(buckets), bounds, list(range(16)), radius, step=3)
        at = 0
        for members in buckets:
            label = {int(m): int(m) for m in members}
            changed = True
            while changed:
                changed = False
                for x in label:
                    low = min(label[y] for y in label if (x ^ y).bit_count() <= radius)
                    if low < label[x]:
                        label[x], changed = low, True
            n = len(members) - len(set(label.values()))
            assert all(label[int(x)] == label[int(y)] for x, y in zip(a[at:at + n], b[at:at + n]))
            at += n
        assert at == len(a)
