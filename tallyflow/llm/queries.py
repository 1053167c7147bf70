"""Corpus jobs bound to stored tables: each takes a session and a data folder and returns its result frame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import chat, language, mixing, quality
from tallyflow.llm.clusters import cluster_vectors
from tallyflow.llm.copies import mark_exact_copies
from tallyflow.llm.decontaminate import find_leaks
from tallyflow.llm.lines import drop_repeated_lines
from tallyflow.llm.passages import drop_repeated_passages
from tallyflow.llm.personal import RULES, find_personal_data, span_list
from tallyflow.llm.simhash import near_duplicate_groups
from tallyflow.llm.tokens import token_count
from tallyflow.llm.whitening import fit_whitening, usable, whiten
from tallyflow.session import ensure_checkpoint_dir, read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document from its text, declared language and source, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return language.identify(docs).select("doc_id", "language", "probability", "kept")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, host and address suffix."""
    pages = language.page_evidence(read_table(spark, data_dir, "pages")).select("page_id", "text", "declared", "host", "suffix")
    return language.identify(pages, declared="declared", host="host", suffix="suffix").select("page_id", "language", "probability", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count("text", spark=spark).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes of an earlier one, and a digest of the rest."""
    out = drop_repeated_passages(read_table(spark, data_dir, "documents"), width=50)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one up to two edits."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn and repeated three times at most, takes of each document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size")).checkpoint()
    return mixing.mix(docs, mixing.cyclic_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by rule, a digest of the rules' spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in RULES]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.array_sort(F.concat("base", "added"))).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, of the turns read back from it and of the text under the loss."""
    done = chat.format_chats(conversations).select("conv_id", "valid", chat.formatted(F.col("segments")).alias("whole"), chat.trained_text(F.col("segments")).alias("loss"))
    turns = done.withColumn("turns", chat.read_back(F.col("whole")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), F.length("whole").cast("long").alias("formatted_chars"), "valid")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training document that holds a test item, exactly or edited, with the alignment score."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, radius=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of all that have exactly the same text: the one with the largest id."""
    marked = mark_exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row each.

    A deviation beyond 64 bits, which takes millions of vectors, is null.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors)
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(e).cast("double") for e in fit.explained]) if fit else F.array().cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows if fit else 0).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                       "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, in steps of 1/64, with the spread of its cluster and of all."""
    vectors = read_table(spark, data_dir, "embeddings").where(usable("embedding") & (F.size("embedding") == 64))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("int"))
    assigned, centroids = cluster_vectors(vectors.select("vec_id", steps.alias("vector")), k=16, rounds=3)
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return assigned.select("vec_id", "cluster", "distance", F.get(F.array(*[F.lit(spread.get(i, 0)).cast("long") for i in range(len(centroids))]).cast("array<long>"), "cluster").alias("cluster_inertia"),
                           F.lit(sum(spread.values())).cast("long").alias("inertia"), F.get(F.array(*map(F.lit, digests)).cast("array<string>"), "cluster").alias("centroid_sha256"))
