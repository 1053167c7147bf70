import os

from tokenizers import Tokenizer

from tallyflow.llm import tokens


def test_counts_equal_whole_encoding(spark):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a", "don't  stop\n\n\tnow", "x<|endoftext|>y <|endoftext|>", "日本語 テキスト", "é" * 9000, "word " * 30000 + "  \n end", "a1 b2 c\x1c d\n" * 9000, "0" * 70000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r[0]: r[1] for r in df.select("text", tokens.token_count("text", spark=spark).alias("n")).collect()}
    assert got == {t: len(encoder.encode(t or "", add_special_tokens=False)) for t in texts}


def test_batches_hold_every_part():
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = ["ab", " cd", "e" * 50, "\n x"]
    assert dict(tokens.encoded_lengths(encoder, parts, 4)) == {p: len(encoder.encode(p)) for p in parts}
    assert tokens.BREAK.split("ab  cd\ne") == ["ab", "  cd", "\ne"]
