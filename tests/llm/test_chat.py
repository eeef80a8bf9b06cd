"""Chat formatting, read back; the turns are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from tracecraft.llm.chat import conversation_digests, format_branches, read_turns

MARKS = "<|im_end|>\n<|im_start|>assistant\n\\p<\\p|\\"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_those_of_the_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", MARKS), (1, 2, "assistant", MARKS + "é\U0001f600"), (1, 3, "user", None),
        (1, 4, "assistant", ""), (1, 5, "assistant", "<"), (2, 0, "user\n<|im_end|>", "x"), (3, None, None, "late"), (3, 1, "user", "y"),
        (4, 0, "user", "same"), (4, 0, "user", "same"), *[(5, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(40)],
        (6, 0, "assistant", "long " * 100_000), (None, 0, "user", "no id"), (None, 1, "assistant", "none"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string")
    found = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    assert len(found) == 7
    for conv in found:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), sha(loss))
    assert conversation_digests(df.limit(0)).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    rows = [
        ("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "good", 2.0), ("t", 3, 1, "assistant", "bad", 1.0),
        ("t", 4, 2, "user", "thanks", 0.5), ("t", 5, 3, "user", "no", 1.5), ("t", 6, 3, "user", "hm", None),
        ("u", 1, 99, "user", "parent is missing", None), ("loop", 1, 2, "user", "a", 1.0), ("loop", 2, 1, "user", "b", 1.0), ("loop", 3, 2, "user", "c", 1.0),
    ]
    df = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    out = format_branches(df, branches=2).withColumn("turns", read_turns(F.col("formatted")))
    found = {(r["tree"], r["rank"]): (r["leaf"], [t["text"] for t in r["turns"]]) for r in out.collect()}
    assert found == {
        ("t", 1): (4, ["q", "good", "thanks"]), ("t", 2): (5, ["q", "bad", "no"]), ("u", 1): (1, ["parent is missing"]),
    }
