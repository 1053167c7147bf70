"""Language of texts from several kinds of evidence, fused by Bayes' rule.

The text speaks through letter pairs, whose frequencies per language are
counted over the whole corpus; the declared markup language through its
reliability; host and address suffix through priors, where a host with few
texts borrows from its suffix and a suffix from all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyflow.llm.arrays import slices, text_bytes
from tallyflow.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 20
BROADCAST_GROUPS = 50_000
UNKNOWN = "und"
LETTERS = np.array([c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)
LETTERS[65:91] = range(97, 123)
GAP = 32 * 256 + 32


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all neighbouring bytes, with anything but letters as a blank, and where each non-empty text begins."""
    data, bounds = text_bytes(column)
    data = LETTERS[data].astype(np.uint16)
    codes = data * 256 + np.append(data[1:], np.uint16(32))
    codes[bounds[1:][bounds[1:] > 0] - 1] = GAP
    return codes, bounds


def pair_counts(docs: DataFrame, text: str, declared: str, languages: tuple[str, ...]) -> np.ndarray:
    """Letter pairs in all texts of each declared language: languages x 65,536, whatever the corpus's size."""
    number = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col(declared)).cast("int")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), 65536), np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0), SLICE_BYTES):
                codes, bounds = _pairs(batch.column(0).slice(a, b - a))
                owner = np.repeat(batch.column(1).slice(a, b - a).to_numpy() - 1, np.diff(bounds))
                for k in range(len(languages)):
                    total[k] += np.bincount(codes[owner == k], minlength=65536)
        language, code = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (language, code, total[language, code])], ["language", "code", "n"])

    known = docs.select(text, number.alias("_number")).where(F.col("_number") > 0)
    out = np.zeros((len(languages), 65536))
    for r in known.mapInArrow(count, "language long, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n")).collect():
        out[r["language"], r["code"]] = r["n"]
    return out


def text_evidence(counts: np.ndarray, weight: float = 0.5, letters: int = 64) -> np.ndarray:
    """Log-likelihood of each letter pair by language, relative to an unknown language of ``letters`` equally likely letters.

    weight: how much a pair counts, since neighbouring pairs say partly the same.
    """
    after = counts.reshape(-1, 256, 256) + 1.0 / letters
    table = weight * (np.log(after / after.sum(axis=2, keepdims=True)) + np.log(letters)).reshape(len(counts), 65536)
    table[:, GAP] = 0
    return table.astype(np.float32)


def _log_likelihoods(text: str, table: np.ndarray) -> Column:
    def of(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), len(table)))
        for a, b in slices(column, SLICE_BYTES):
            codes, bounds = _pairs(column.slice(a, b - a))
            full = np.flatnonzero(np.diff(bounds))
            for k in range(len(table) if len(full) else 0):
                out[a + full, k] = np.add.reduceat(table[k][codes], bounds[full], dtype=np.float64)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(table), out.ravel())

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return arrow_udf(of, "array<double>")(F.col(text))


def identify(docs: DataFrame, text: str = "text", declared: str = "lang", host: str | None = "source", suffix: str | None = None,
             languages: tuple[str, ...] = ("de", "en", "es", "fr"), trust: float = 0.9, borrow: float = 20.0, least: float = 0.5) -> DataFrame:
    """Add ``language``, ``probability`` and ``kept`` to every row of ``docs``.

    trust: how often a declared language is right.  borrow: as how many texts
    the next wider group counts in a prior.  A row's own declaration is left out
    of the priors.  kept: the best language is one of ``languages`` and at least
    ``least`` probable.  A text without letters is 'und' and not kept; a null or
    other declared language, host or suffix is no evidence; ties go to the first
    language; columns of these three names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("language", "probability", "kept")]
    table = text_evidence(pair_counts(docs, text, declared, languages))
    own = [F.coalesce((F.col(declared) == x).cast("double"), F.lit(0.0)) for x in languages]

    def tally(by: str, name: str) -> DataFrame:
        """Declared languages per host or suffix; sent to the texts if few, so that these need not move."""
        known = docs.where(F.col(declared).isin(*languages) & F.col(by).isNotNull())
        counted = known.groupBy(F.col(by).alias(f"_{name}")).agg(F.array(*[F.sum(x) for x in own]).alias(f"_n_{name}")).checkpoint()
        return F.broadcast(counted) if counted.count() <= BROADCAST_GROUPS else counted

    everywhere = docs.agg(F.array(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in own])).first()[0]
    prior = [F.lit((n + 1.0) / (sum(everywhere) + len(languages))) for n in everywhere]
    rows = docs
    for by, name in ((suffix, "suffix"), (host, "host")):
        if by:
            rows = rows.join(tally(by, name), F.col(by) == F.col(f"_{name}"), "left")
            counts = [F.coalesce(F.col(f"_n_{name}")[k] - own[k], F.lit(0.0)) for k in range(len(languages))]
            total = reduce(lambda a, b: a + b, counts)
            prior = [(counts[k] + borrow * prior[k]) / (total + borrow) for k in range(len(languages))]
    said = [F.when(~F.col(declared).isin(*languages) | F.col(declared).isNull(), 0.0).when(F.col(declared) == x, float(np.log(trust)))
            .otherwise(float(np.log((1 - trust) / len(languages)))) for x in languages]
    scored = rows.withColumn("_text", _log_likelihoods(text, table))
    # The unknown language has likelihood 1 for the text, any declaration by chance, and a small prior.
    unknown = F.when(F.col(declared).isin(*languages), float(np.log(1.0 / len(languages)))).otherwise(0.0) + float(np.log(0.01))
    scores = [F.struct((F.col("_text")[k] + said[k] + F.log(prior[k])).alias("s"), F.lit(-k).alias("k"), F.lit(x).alias("x")) for k, x in enumerate(languages)]
    scored = scored.withColumn("_all", F.array(*scores, F.struct(unknown.alias("s"), F.lit(1).alias("k"), F.lit(UNKNOWN).alias("x"))))
    best = F.array_max("_all")
    weight = F.aggregate("_all", F.lit(0.0), lambda a, x: a + F.exp(x["s"] - best["s"]))
    blank = ~F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}")
    return scored.select(*columns, F.when(blank, UNKNOWN).otherwise(best["x"]).alias("language"), (1.0 / weight).alias("probability")).withColumn(
        "kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))


def page_evidence(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add text, declared language, host and address suffix of web pages."""
    body = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*+>|&\w++;", " ")
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    declared = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z]++)", 1))
    return pages.withColumns({"text": body, "declared": F.nullif(declared, F.lit("")), "host": host, "suffix": F.substring_index(host, ".", -1)})
