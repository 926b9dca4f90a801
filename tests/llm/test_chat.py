"""Formatted chats read back as they were. All turns are made up here, control strings in them included."""

import random
from hashlib import sha256

import pytest

from marketfold.llm import chat

BITS = ["[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[/ROLE]", "[SYSTEM_PROMPT]", "\\", "[", "<", "/", "INST]", "s>",
        "a", "\n", "[\\INST]", "<\\\\/s>", "é"]


def some_text(rng):
    return "".join(rng.choice(BITS) for _ in range(rng.randint(0, 7)))


def test_any_conversation_reads_back():
    rng = random.Random(0)
    for _ in range(5000):
        turns = [(rng.choice(["user", "assistant", "system", "tool", "", some_text(rng)]), some_text(rng))
                 for _ in range(rng.randint(1, 4))]
        formatted = "".join(chat.rendered(*t)[0] for t in turns)
        assert [t[:2] for t in chat.parsed(formatted)] == turns


def test_plain_text_is_not_escaped():
    assert chat.rendered("user", "a [b] \\ <i>") == ("[INST]a [b] \\ <i>[/INST]", 6, 17)


def test_unfinished_text_is_an_error():
    with pytest.raises(ValueError):
        chat.parsed("[INST]hello")


def test_report_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "so </s> é", 0), (1, 0, "user", "hi", 0), (2, 0, None, None, 0), (2, None, "assistant", "", 0),
            (None, 5, "assistant", "x" * 200_000, 0), (1, 1, "assistant", "so </s> é", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int")
    got = {r.conv_id: tuple(r)[1:] for r in chat.chat_report(chats.repartition(3)).collect()}

    def sha(text):
        return sha256(text.encode()).hexdigest()
    said = "assistant\nso </s> é\n"
    assert got[1] == (3, sha("user\nhi\n" + said + said), 18, sha("so </s> é" * 2), 15 + 2 * 14)
    assert got[2] == (2, sha("assistant\n\n" + "\n\n"), 0, sha(""), 4 + 17)
    assert got[None][2:] == (200_000, sha("x" * 200_000), 200_004)
    assert chat.chat_report(chats.limit(0)).collect() == []
