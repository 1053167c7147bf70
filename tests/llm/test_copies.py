"""Exact copies against a plain grouping, over many runs of digests."""

import random

import pytest

from tallyflow.llm.copies import mark_exact_copies


def test_one_row_of_equal_texts_stays(spark):
    rng = random.Random(3)
    texts = ["", None, "a", "a ", "A", "é", "long " * 5000]
    rows = [(i, rng.choice(texts) if i % 3 else "hot") for i in range(400)] + [(None, "a"), (None, "alone"), (7, "twice"), (7, "twice")]
    # One row or a few per partition, so that the runs are merged in more than one round.
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept", "'x' as digest", "2 as run").repartition(70)
    for keep, best in (("smallest", min), ("largest", max)):
        out = mark_exact_copies(docs, keep=keep).collect()
        groups = {}
        for i, text in rows:
            groups.setdefault(text or "", []).append(i)
        expected = sorted((i, best([x for x in ids if x is not None], default=None), len(ids)) for ids in groups.values() for i in ids if i is not None)
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in out if r.doc_id is not None) == expected
        assert len(out) == len(rows) and sum(r.kept for r in out) == len(groups)
        assert all(r.doc_id == r.keep_id for r in out if r.kept)


def test_copies_of_an_empty_table_and_a_wrong_choice(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_exact_copies(docs).count() == 0
    with pytest.raises(ValueError):
        mark_exact_copies(docs, keep="any")
