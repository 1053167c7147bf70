import random
import re

from pyspark.sql import functions as F

from tallyflow.llm import boosting
from tallyflow.llm.personal import find_personal_data, redact, span_list

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


def test_rules_equal_plain_expressions(spark):
    # Addresses and numbers made up for the test, whole, broken and run together.
    rng = random.Random(9)
    bits = ["a.b@c.de", "x@y", "@", "é", " ", "-", ".", "+1 (555) 010-9999", "4539 1488 0343 6467", "4539148803436467", "192.0.2.7", "300.1.1.1", "1.2.3.4.5.6.7.8", "_q@r.s_t@u.v", "00000000012", "+49", "7", "(0)30 12345678"]
    texts = [None, "", "1" * 30000, "1 " * 20000, "a" * 50000 + "@b.c", "+" + "1 " * 5] + ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as base", "2 as proposed")
    found = find_personal_data(df).select("doc_id", span_list(F.col("base")).alias("base"), "added").collect()
    assert {r["doc_id"]: r["base"] for r in found} == {i: by_hand(t) for i, t in enumerate(texts)}
    assert find_personal_data(df.limit(0)).count() == 0


def test_look_alikes_are_added(spark):
    # Made-up card numbers: one has a wrong check digit, so that only its format and context speak for it.
    rng = random.Random(3)
    card = "4539 1488 0343 6467"
    rows = [(i, f"card {card}, order 20{rng.randint(10, 24)}{rng.randint(1000, 9999)} came") for i in range(300)] + [(999, "é card 4539 1488 0343 6468 now")]
    out = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s["kind"] for s in out[i]["base"]] == ["card"] and not out[i]["added"] for i in range(300))
    assert [(s["start"], s["end"]) for s in out[999]["added"]] == [(7, 26)]


def test_secrets_are_found_under_any_name(spark):
    # Made-up access tokens, beside long words, numbers and paths that are none.
    rng = random.Random(5)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'é token = "{value()}" then') for i in range(200)]
    rows += [(i, f"Donaudampfschifffahrt number {rng.randint(10**16, 10**17)} in docs/guides/first-steps") for i in range(200, 500)]
    rows += [(900, f'session = "{value()}"'), (901, f'API_KEY: "{value()}"'), (902, 'title = "Donaudampfschifffahrt"')]
    out = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["added"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == [("secret", 11, 51)] for i in range(200))
    assert out[900] == [("secret", 11, 51)] and out[901] == [("secret", 10, 50)]
    assert not any(out[i] for i in [*range(200, 500), 902])


def test_failed_check_digits_alone_add_nothing(spark):
    # Made-up numbers of sixteen digits without any context; about a tenth pass as cards.
    rng = random.Random(8)
    rows = [(i, f"so {rng.randint(4 * 10**15, 5 * 10**15)} it was") for i in range(2000)]
    out = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 100 < sum(len(r["base"]) for r in out) < 300 and not any(r["added"] for r in out)


def test_redaction(spark):
    df = spark.sql("select 'é a@b.c x' as t, array(named_struct('start', 2, 'rank', 0, 'end', 7, 'kind', 'email'), named_struct('start', 3, 'rank', 4, 'end', 8, 'kind', 'address')) as s")
    assert df.select(redact(F.col("t"), F.col("s"))).first()[0] == "é [email]x"


def test_trees_reach_held_out_accuracy():
    rows = lambda odd: [((a, b, c), *((9, 1) if (a > 3) != (b > 2) else (1, 9))) for a in range(7) for b in range(5) for c in range(4) if (a + b + c) % 2 == odd]
    trees, held = boosting.fit(rows(0)), rows(1)
    right = sum(yes if sum(t.score(x) for t in trees) > 0 else no for x, yes, no in held)
    assert right == 0.9 * sum(yes + no for _, yes, no in held)
    assert boosting.threshold(trees, held, 0.95) == float("inf") and boosting.threshold(trees, held, 0.85) < 3
    assert boosting.fit([]) == [] and boosting.threshold([], [], 0.9) == float("inf")
