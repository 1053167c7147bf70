"""Personal data in texts: exact rules, and look-alikes that boosted trees tell from chance.

Rules find e-mail and IP addresses, payment cards and phone numbers.  Broader
patterns propose more spans, overlapping or not, and trees decide which of them
to add, above a threshold set on held-out documents.  Addresses and numbers are
learned from the rules' own finds.  Secrets, such as access tokens, have no
rule: their trees learn from values that the text itself assigns to a name like
"token" or "password", but never see that name, so that they judge values under
any name by format and punctuation.  All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm import boosting
from tallyflow.session import ensure_checkpoint_dir

#: Kinds in order; possessive repeats and fixed beginnings keep matching linear in very long words.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]++",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}
#: A character without which a pattern cannot match, to skip most texts early.
NEEDS = {"email": "@", "phone": "+", "address": "@"}
HINTS = r"(?i)(?:mail|tel|phone|call|fax|mobile|card|visa|contact|ip)\W{0,3}$"
#: What stands before a value that its text calls a secret.
SECRET_NAMES = r"""(?i)(?:token|secret|passw(?:or)?d|pwd|credentials?|(?:api|access|private)[_-]?key)["']?\s{0,2}[:=]\s{0,2}["'`]?$"""


def spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), in characters from 0, end exclusive."""
    kind = "array<struct<start:int,end:int,value:string,before:string>>"
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(a["out"], F.array(one)).alias("out"))

    # The text after the last match has no value beside it.
    matched = F.filter(parts, lambda x: x["value"].isNotNull())
    found = F.aggregate(matched, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out")), step, lambda a: a["out"])
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.array().cast(kind)) if needs else found


def _luhn(digits: Column) -> Column:
    def step(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = (F.length(digits) - i) % 2 == 1
        return total + F.when(twice, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.translate(value, " -+().", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _count(value: Column, chars: str) -> Column:
    return F.length(value) - F.length(F.translate(value, chars, ""))


def _features(span: Column) -> Column:
    """Format and context of a proposed address or number, as small whole numbers."""
    value, before = span["value"], span["before"]
    most = lambda c, n: F.least(c, F.lit(n))
    return F.array(most(_count(value, "0123456789"), 20), most(_count(value, " "), 5), most(_count(value, "-"), 5), most(_count(value, "."), 5), most(_count(value, "()"), 2), most(_count(value, "+"), 2), most(_count(value, "@"), 1),
                   most(F.length(F.regexp_extract(value, r"^\D*([0-9]*)", 1)), 20), F.when(before.rlike(HINTS), 1).otherwise(0),
                   F.when(before.rlike(r"\w$"), 1).otherwise(0)).cast("array<int>")


def _secret_features(span: Column) -> Column:
    """Length, make-up and surrounding punctuation of a proposed secret, as small whole numbers."""
    value, before = span["value"], span["before"]
    tenths = lambda c: F.floor(10 * c / F.length(value))
    runs = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]+", "0")
    # Of equally good splits the trees take the last feature, so format goes before punctuation.
    return F.array(F.when(before.rlike("[\"'`]$"), 1).otherwise(0), F.when(before.rlike("[:=]\\s{0,2}[\"'`]?$"), 1).otherwise(0), F.when(F.lower(value) != value, 1).otherwise(0),
                   F.least(_count(value, "_+/-"), F.lit(4)), F.floor(F.least(F.length(value), F.lit(80)) / 4), tenths(_count(value, "0123456789")),
                   tenths(F.length(runs))).cast("array<int>")


def _tagged(span: Column, rank: int, kind: str) -> Column:
    return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def _by_rule(text: Column, rank: int, kind: str) -> Column:
    matches = F.filter(spans(text, RULES[kind], NEEDS.get(kind)), lambda s: _valid(kind, s["value"]))
    return F.transform(matches, lambda s: _tagged(s, rank, kind))


def _proposals(text: Column, rank: int, kind: str) -> Column:
    matches = spans(text, PROPOSALS[kind], NEEDS.get(kind))
    if kind == "number":
        # Long digits that fail the check digit of cards are chance, unless the words before them say otherwise.
        chance = lambda s: s["value"].rlike(r"^[0-9\x20-]+$") & (F.length(F.translate(s["value"], " -", "")) >= 12) & ~s["before"].rlike(HINTS)
        matches = F.filter(matches, lambda s: F.when(chance(s), _valid("card", s["value"])).otherwise(True))
    x, named = (_secret_features, lambda s: s["before"].rlike(SECRET_NAMES)) if kind == "secret" else (_features, lambda s: F.lit(False))
    return F.transform(matches, lambda s: F.struct(_tagged(s, rank, kind).alias("span"), x(s).alias("x"), named(s).alias("named")))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = 0.9) -> DataFrame:
    """(doc_id, base, added): spans (start, rank, end, kind) found by rule and by the trees, in order.

    precision: the least share of true finds among held-out proposals above the
    threshold.  Trees are fitted to counts of the distinct feature vectors in
    all documents, a table whose size the features bound; documents are split
    in two halves by a hash, one for fitting and one for the threshold.  Where
    a half holds too few finds to learn from, nothing is added.  A null text
    has no spans; repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    span = "array<struct<start:int,rank:int,end:int,kind:string>>"
    base = [_by_rule(whole, rank, kind) for rank, kind in enumerate(RULES)]
    proposed = [_proposals(whole, rank, kind) for rank, kind in enumerate(PROPOSALS, len(RULES))]
    found = docs.select(F.col(doc_id).alias("doc_id"), (F.xxhash64(text) % 2 == 0).alias("fits"), F.array_sort(F.concat(*base)).cast(span).alias("base"),
                        F.concat(*proposed).alias("proposed")).checkpoint()
    known = lambda p: F.exists("base", lambda b: (b["start"] < p["span"]["end"]) & (b["end"] > p["span"]["start"]))
    # A secret may hold digits that pass for a card; only one wholly inside a find is known.
    within = lambda p: F.exists("base", lambda b: (b["start"] <= p["span"]["start"]) & (b["end"] >= p["span"]["end"]))
    secret = lambda p: p["span"]["kind"] == "secret"
    labels = F.transform("proposed", lambda p: F.struct(secret(p).alias("secret"), p["x"].alias("x"), F.when(secret(p), p["named"] & ~within(p)).otherwise(known(p)).alias("yes")))
    labelled = found.select("fits", F.explode(labels).alias("p"))
    counts = labelled.groupBy("fits", "p.secret", "p.x").agg(F.count_if("p.yes").alias("yes"), F.count_if(~F.col("p.yes")).alias("no")).collect()

    def likely(p: Column, secrets: bool) -> Column:
        halves = [sorted((tuple(r["x"]), r["yes"], r["no"]) for r in counts if r["secret"] is secrets and r["fits"] is fits) for fits in (True, False)]
        trees = boosting.fit(halves[0])
        return boosting.score(trees, p["x"]) >= F.lit(boosting.threshold(trees, halves[1], precision))

    chosen = F.filter("proposed", lambda p: F.when(secret(p), ~within(p) & likely(p, True)).otherwise(~known(p) & likely(p, False)))
    return found.select("doc_id", "base", F.array_sort(F.transform(chosen, lambda p: p["span"])).cast(span).alias("added"))


def span_list(found: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    def step(a: Column, s: Column) -> Column:
        gap = F.substr(text, a["at"] + 1, s["start"] - a["at"])
        shown = F.when(s["start"] >= a["at"], F.concat(a["out"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), shown.alias("out"))

    return F.aggregate(F.array_sort(found), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))
