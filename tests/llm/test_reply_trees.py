"""Reply trees: paths, ranks and exact round trips. All messages are made up."""

import hashlib
import random

from hromada.llm.conversation_digests import format_chat_logs
from hromada.llm.reply_trees import best_threads, read_conversation, write_conversation

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_round_trip_with_marks_inside_texts():
    rng = random.Random(6)
    bits = ["<|turn|>", "<|text|>", "<|end|>", "<", "|", "\\", "<\\|", "<\\\\|end|>", "a", "\n", "</s>[INST] ok [/INST]"]
    for _ in range(2000):
        turns = [("".join(rng.choices(bits, k=3)), "".join(rng.choices(bits, k=rng.randint(0, 9)))) for _ in range(3)]
        assert read_conversation(write_conversation(turns).text) == turns


def test_best_branches_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
            (1, 4, 3, "user", "more", 0.9), (1, 5, 2, "user", "why", 0.1), (1, 5, 2, "user", "why", 0.1),
            (2, 1, 99, "user", "orphan", None), (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    rows += [(4, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(300)]
    got = best_threads(spark.createDataFrame(rows, MESSAGES), branches=2).collect()
    ways = {}
    for r in sorted(got, key=lambda r: (r.tree_id, r.branch, r.place)):
        ways.setdefault((r.tree_id, r.branch), []).append(r.text)
    assert ways == {(1, 1): ["q", "good", "more"], (1, 2): ["q", "bad", "why"], (2, 1): ["orphan"],
                    (4, 1): [str(i) for i in range(300)]}


def test_chat_logs_read_back(spark):
    logs = [(1, 2, "assistant", "<|end|> b"), (1, 1, "user", None), (1, 3, "assistant", "é"), (2, 1, None, "x" * 200000),
            (3, 1, "user", "same"), (3, 1, "user", "same"), (3, None, "system", "first")]
    df = spark.createDataFrame([(*r, 0) for r in logs], "conv_id long, turn long, role string, text string, score int")
    got = {r.conv_id: r for r in format_chat_logs(df).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1].turns_sha256 == sha("user\n\nassistant\n<|end|> b\nassistant\né\n") and got[1].n_turns == 3
    assert got[1].loss_sha256 == sha("<|end|> bé") and got[1].loss_chars == 10
    assert got[2].turns_sha256 == sha("\n" + "x" * 200000 + "\n") and got[2].loss_chars == 0
    assert got[3].turns_sha256 == sha("system\nfirst\nuser\nsame\nuser\nsame\n")
    assert format_chat_logs(df.limit(0)).count() == 0
