"""Exact copies of documents, found by merging sorted runs of digests in a tree.

Every partition of the documents is a run of entries (digest, best row, number
of rows).  A round merges ``2**BITS`` neighbouring runs into one and keeps the
best row of equal digests, until one run is left; its entries then go back down
the same tree to the rows.  A text that fills a third of the table is therefore
one entry per run on the way up, and no join key ever holds more rows than one
partition.  Only digests, ids and counts travel, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import ensure_checkpoint_dir

#: Runs merged into one in a round, as a power of two.
BITS = 5


def mark_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) of every row: the row that stays of all with the same text.

    keep: whether the row with the ``smallest`` or the ``largest`` id stays.
    Entries are merged only if both the SHA-256 and the length of their texts
    agree.  A null text counts as empty.  A null id is never preferred.  Of rows
    alike in id and text exactly one is kept.  An empty table gives an empty
    result; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    ensure_checkpoint_dir(docs.sparkSession)
    whole, text_key = F.coalesce(F.col(text), F.lit("")), ["digest", "n_bytes"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(whole, 256)).alias("digest"), F.octet_length(whole).alias("n_bytes"), F.monotonically_increasing_id().alias("row"))
    # The upper bits of such an id are the number of the partition, which is the row's run.
    rows = rows.withColumn("run", F.shiftright("row", 33).cast("int")).checkpoint()

    if keep == "smallest":
        best, place = F.min, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    else:
        best, place = F.max, F.struct(F.col("doc_id").isNotNull().alias("has_id"), "doc_id", "row")
    levels = [rows.groupBy(*text_key, "run").agg(best(place).alias("best"), F.count(F.lit(1)).alias("n")).checkpoint()]
    last = rows.agg(F.max("run")).first()[0] or 0
    while last:
        last >>= BITS
        merged = levels[-1].groupBy(*text_key, F.shiftright("run", BITS).alias("run")).agg(best("best").alias("best"), F.sum("n").alias("n"))
        levels.append(merged.checkpoint())

    known = levels.pop()
    while levels:
        above = known.withColumnRenamed("run", "above")
        known = levels.pop().select(*text_key, "run", F.shiftright("run", BITS).alias("above")).join(above, [*text_key, "above"]).drop("above")
    return rows.join(known, [*text_key, "run"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("row") == F.col("best.row")).alias("kept"), "digest")
