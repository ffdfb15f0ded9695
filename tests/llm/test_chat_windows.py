"""Chat windows: exact round trips, budgets and masks. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import byte_bpe, chat_windows
from txnrisk.llm.chat_windows import Limits

TRICKY = ["</turn>", "<turn user>", "<\\/turn>", "<\\\\turn ", "\\", "<", "turn", "\n", "word ", "é", ""]


def _chats(seed: int) -> list[tuple]:
    chance, rows = random.Random(seed), []
    for conv_id in range(40):
        for turn in range(chance.choice((0, 1, 2, 5, 40))):
            role = "system" if turn == 0 and chance.random() < 0.5 else ("user", "assistant")[turn % 2]
            rows.append((conv_id, turn, role, "".join(chance.choices(TRICKY, k=chance.randrange(30)))))
    return rows + [(50, None, None, None), (50, 1, "assistant", "word " * 400), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice"),
                   (None, 0, "a>b\n", "lost"), (51, 0, "system", "alone"), (52, 0, "system", "word " * 300), (52, 1, "user", "hi")]


@pytest.mark.parametrize("task_turns", [100_000, 12])
def test_windows_give_every_turn_back(spark, task_turns):
    rows, limits = _chats(1), Limits(120, 40, 60)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    frame = frame.withColumns({name: F.lit("clash") for name in ("piece", "why", "window", "cuts")})
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: [(x is not None, x) for x in row]):
        chats[conv_id].append((role or "", text or ""))
    found = {row.conv_id: row for row in chat_windows.chat_digests(frame, limits, task_turns=task_turns).collect()}
    assert found.keys() == chats.keys()
    for conv_id, turns in chats.items():
        learnt, row = "".join(text for role, text in turns if role == "assistant"), found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())

    encoder = byte_bpe.encoding(byte_bpe.read_tokenizer(byte_bpe.default_tokenizer()))
    windows = chat_windows.format_chats(frame, limits, task_turns=task_turns).collect()
    assert sum(len(w.text) for w in windows) == sum(row.formatted_chars for row in found.values())
    for window in windows:
        turns = chat_windows.read_turns(window.text)
        assert len(turns) == window.n_turns and len(encoder.encode_ordinary(window.text)) <= window.n_tokens
        system = chats[window.conv_id][0] if chats[window.conv_id][0][0] == "system" else None
        if system and len(encoder.encode_ordinary(system[1])) < 40:
            assert turns[0] == system
        new = window.n_turns - window.n_repeated
        assert window.n_tokens <= limits.window or new == 1 and window.n_repeated <= 1 or new == 2 and turns[0] == system
        assert len(window.learnt) == sum(role == "assistant" for role, _ in turns[window.n_repeated:])
    assert sum(w.n_repeated > 1 for w in windows) > 10


def test_no_chats(spark):
    assert chat_windows.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
