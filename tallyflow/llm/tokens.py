"""Token counts of whole texts, encoded in batches of balanced size."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyflow.llm.arrays import slices

SLICE_BYTES = 4 << 20
BATCH_CHARS = 1 << 20
MEMO_CHARS = 16 << 20
#: White space after anything else starts a new word for every word-splitting byte-pair encoder.
BREAK = re.compile(r"(?<=\S)(?=[ \n\t])")


def encoded_lengths(encoder, parts: Iterable[str], limit: int = BATCH_CHARS) -> Iterator[tuple[str, int]]:
    """Each part with its number of tokens, encoded in batches of about ``limit`` characters."""
    batch, held = [], 0
    for part in parts:
        batch.append(part)
        held += len(part)
        if held >= limit:
            yield from zip(batch, map(len, encoder.encode_batch_fast(batch, add_special_tokens=False)))
            batch, held = [], 0
    yield from zip(batch, map(len, encoder.encode_batch_fast(batch, add_special_tokens=False)))


def token_count(text: Column | str, vocabulary: str | None = None, spark: SparkSession | None = None) -> Column:
    """Number of tokens of a text column under a byte-level BPE tokenizer file; null counts as empty.

    vocabulary: path of the tokenizer's JSON file, by default byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names.  Only the driver reads it; workers
    get its content, whose size the vocabulary bounds.  Special strings inside
    texts count as the special tokens they spell, and none are added.

    Texts are split before white space that follows a word, where no token can
    lie across, so a very long text needs no long encoding and a word that was
    just seen is not encoded again.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = spark or SparkSession.getActiveSession()
    with open(path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    @arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(model.value)
        known: dict[str, int] = {}
        for column in columns:
            out = np.zeros(len(column), np.int64)
            for a, b in slices(column, SLICE_BYTES):
                texts = [BREAK.split(t) if t else [] for t in column.slice(a, b - a).to_pylist()]
                known.update(encoded_lengths(encoder, set().union(*texts).difference(known)))
                out[a:b] = [sum(map(known.__getitem__, parts)) for parts in texts]
                if sum(map(len, known)) > MEMO_CHARS:
                    known.clear()
            yield pa.array(out)

    return count(F.col(text) if isinstance(text, str) else text)
