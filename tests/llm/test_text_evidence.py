"""Language evidence and test items in training texts, on small texts made up for the test."""

import random

import numpy as np

from tallyflow.llm.decontaminate import align, find_leaks, mark_leaks
from tallyflow.llm.language import identify, page_evidence

WORDS = {"en": "the house stands near a wide river with old trees", "de": "das große haus steht nahe beim fluss und alten bäumen", "es": "la casa está cerca del río con árboles viejos", "fr": "la maison près de la rivière où sont les vieux arbres"}


def sentence(rng, lang, n=12):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang), lang, f"{lang}.example") for i, lang in enumerate(["en", "de", "es", "fr"] * 40)]
    held = [(1000 + i, sentence(rng, lang), None, "new.example") for i, lang in enumerate(["en", "de", "es", "fr"] * 10)]
    odd = [(2000, None, "en", "en.example"), (2001, "", None, None), (2002, "12 !", "de", None), (2003, "qxzj kwqx zzqk " * 30, None, None), (2004, "la", None, "es.example"), (2005, "la", None, "fr.example"), (2006, sentence(rng, "de", 20000), "xx", "")]
    df = spark.createDataFrame(rows + held + odd, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as language", "2 as host")
    got = {r["doc_id"]: r for r in identify(df).collect()}
    assert len(got) == len(rows) + len(held) + len(odd)
    assert np.mean([got[r[0]]["language"] == ["en", "de", "es", "fr"][i % 4] for i, r in enumerate(held)]) == 1
    assert all(got[r[0]]["kept"] for r in rows + held)
    assert [got[i]["language"] for i in (2000, 2001, 2002, 2003)] == ["und"] * 4 and not got[2003]["kept"]
    # The same short word follows its host's other texts.
    assert (got[2004]["language"], got[2005]["language"], got[2006]["language"]) == ("es", "fr", "de")
    assert identify(df.limit(0)).count() == 0


def test_page_evidence(spark):
    html = '<html class="a" lang="de-AT"><script>var x="the";</script><body><p>Guten&nbsp;Tag</p><!-- the --></body></html>'
    row = page_evidence(spark.createDataFrame([("https://www.Shop.example.AT/x", html), (None, None)], "url string, html string")).collect()
    assert (row[0]["declared"], row[0]["host"], row[0]["suffix"], row[0]["text"].split()) == ("de", "www.shop.example.at", "at", ["Guten", "Tag"])
    assert row[1]["declared"] is None and row[1]["host"] is None


def smith_waterman(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a[i - 1] == b[j - 1] else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(2)
    items, texts = rng.integers(2, 6, (200, 9)).astype(np.uint64), rng.integers(2, 6, (200, 17)).astype(np.uint64)
    assert align(items, texts).tolist() == [smith_waterman(a.tolist(), b.tolist()) for a, b in zip(items, texts)]


def test_exact_and_edited_items_are_found(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijé", k=rng.randint(2, 7)))
    items = [" ".join(word() for _ in range(rng.randint(12, 60))) for _ in range(30)]
    filler = lambda n: " ".join(rng.choice(["the", "of", "and", word()]) for _ in range(n))
    edited = lambda text: " ".join(word() if i % 7 == 3 else w.upper() + "," for i, w in enumerate(text.split()) if i % 11 != 5)
    docs, want = [], set()
    for i in range(120):
        k = i % 30
        body = [filler(40), items[k] if i % 4 == 0 else edited(items[k]) if i % 4 == 1 else filler(20), filler(3000 if i == 0 else 10)]
        docs.append((i, "\n".join(body)))
        want |= {(i, k)} if i % 4 < 2 else set()
    docs += [(500, None), (501, ""), (502, items[3]), (502, items[3])]
    want |= {(502, 3)}
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as score")
    bench = spark.createDataFrame([*enumerate(items), (77, None), (78, "two words"), (None, "never seen in any of the texts")], "item_id long, text string")
    got = find_leaks(df, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) + 1
    assert all(r["score"] == 1 for r in got if r["doc_id"] % 4 == 0)
    assert find_leaks(df.limit(0), bench).count() == 0
    assert mark_leaks(df, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_items_with_every_fourth_word_replaced_are_found(spark):
    # Items and their damaged copies are made up for the test.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [" ".join(word() for _ in range(rng.randint(16, 50))) for _ in range(40)]
    copies = [" ".join(word() if i % 4 == k % 4 else w for i, w in enumerate(x.split())) for k, x in enumerate(items)]
    df = spark.createDataFrame([(k, f"{word()} {x} {word()}") for k, x in enumerate(copies)], "doc_id long, text string")
    got = find_leaks(df, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(k, k) for k in range(40)]
