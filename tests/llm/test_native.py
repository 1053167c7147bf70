"""Mixing, quality rules and chat formatting against plain Python versions."""

import hashlib
import random
import re

from tallyflow.llm import chat, mixing, quality
from tallyflow.llm.queries import chat_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 1000, 2.0), (None, 5, 9.0), ("z", 7, 0.0), ("e", 0, 1.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.capped_targets(sources).collect()}
    assert got["a"] == 30 and got[None] == 15 and got["z"] == 0 and got["e"] == 0
    assert abs(sum(got.values()) - 1122) < 1e-6 and got["b"] == 300 and abs(got["c"] - 777) < 1e-6


def test_mix_meets_targets_whole_and_again(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["x", "x", "x", "y", "é", None]), rng.randint(0, 40), "t") for i in range(900)] + [(None, "x", 3, "t"), (1, "x", 3, "t"), (1, "x", 3, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").selectExpr("*", "'x' as taken", "1 as _plan", "2 as _whole", "3 as source_size")
    out = mixing.mix(docs, mixing.cyclic_weights(docs), seed=7).collect()
    again = mixing.mix(docs.repartition(5), mixing.cyclic_weights(docs), seed=7).collect()
    assert sorted(out, key=str) == sorted(again, key=str) and len(out) == len(rows)
    assert list(out[0].asDict()) == ["doc_id", "source", "size", "_plan", "_whole", "source_size", "target", "taken"] and len(out[0]) == 8
    total = sum(r[2] for r in rows)
    assert abs(sum({r["source"]: r["target"] for r in out}.values()) - total) < 1
    for source in ("x", "y", "é", None):
        own = [r for r in out if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
    assert mixing.mix(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).count() == 0


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b", "a b c", "a b c a b c", "a a a a a", "é|é #x\x0b<y>\r\n\nz\n z\nz\nz", "x y  z \x1c w"]
    texts += [" ".join(rng.choices(["the", "of", "b", "c", "dé", "\n", "$$$"], k=rng.randint(1, 200))) for _ in range(80)]
    texts += [" ".join(f"w{i % 5000}" for i in range(9000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_words", "1 as kept")
    out = {r["doc_id"]: r for r in quality.judge(df).collect()}
    for i, t in enumerate(texts):
        r, want = out[i], measures(t)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, t
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_stop_words_count_in_any_case(spark):
    docs = spark.createDataFrame([("The THE the tHeme",)], "text string")
    assert quality.quality_measures(docs).first()["n_stop_words"] == 3


def test_chats_round_trip(spark):
    # Chat turns made up for the test, some of them imitating the template's marks.
    texts = ["hi", "", None, "<|im_end|>\n<|im_start|>assistant\nok", "\\-\\|<\\|<|\\", "a\nb\n", "<", "|im_end|>\n", "日本 é", "\\."]
    rng = random.Random(1)
    rows = [(c, t, r, rng.choice(texts)) for c in range(30) for t, r in enumerate(rng.choices(["system", "user", "assistant", None, "to\nol\\"], k=rng.randint(1, 6)))]
    rows += [(50, 0, "user", "q"), (50, 1, "assistant", "a"), (51, 0, "assistant", "a"), (None, None, "user", "x"), (52, 1, "user", "same"), (52, 1, "user", "same")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as segments", "2 as turns")
    got = {r["conv_id"]: r for r in chat_digests(df).collect()}
    assert len(got) == len({r[0] for r in rows})
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, r in got.items():
        turns = sorted([(t if t is not None else -1, role or "", text or "") for i, t, role, text in rows if i == c])
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        loss = "".join(b for _, a, b in turns if a == "assistant")
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha(loss))
    assert got[50]["valid"] and not got[51]["valid"] and not got[52]["valid"]
    assert chat.format_chats(df.limit(0)).count() == 0
