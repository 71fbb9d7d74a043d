"""Chat windows, on turns made up for these tests."""

import random

import pytest

from crawlens.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window int"


@pytest.fixture(scope="module")
def turns():
    rnd = random.Random(2)
    word = lambda: rnd.choice(["<|im_end|>", "<\\|", "one", "zwei", "<|im_start|>user\n", "dé", "\n", "\\", "%0A"])
    rows = []
    for conv in range(20):
        start = conv % 2
        if start:
            rows.append((conv, 0, "system", "made up: " + word(), 1))
        for i in range(start, rnd.randrange(2, 60)):
            rows.append((conv, i, ["user", "assistant"][(i - start) % 2], " ".join(word() for _ in range(rnd.randrange(30))), 1))
    rows += [(20, 0, "assistant", "word " * 400, 1), (21, None, None, None, 1), (21, 1, "odd\nrole%", "x", 1),
             (22, 0, "user", "same", 1), (22, 0, "user", "same", 1), (None, 0, "user", "no id", 1)]
    rows += [(23, i, "user" if i % 2 else "assistant", "turn", 1) for i in range(2500)]
    return rows


def test_every_turn_is_learned_once_and_windows_fit(spark, turns):
    budget, history = 200, 50
    windows = chat.format_windows(spark.createDataFrame(turns, SCHEMA), budget, history).cache()
    expected = {}
    for conv, turn, role, text, _ in sorted(turns, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    said, learned = {}, {}
    for row in sorted(chat.read_back(windows).collect(), key=lambda r: (r.block, r.window)):
        said.setdefault(row.conv_id, []).extend((t.role, t.text) for t in row.turns)
        learned.setdefault(row.conv_id, []).extend(row.learned)
    assert said == expected
    assert {c: [t for r, t in turns if r == "assistant"] for c, turns in expected.items()} == learned
    opening = min((r.block, r.window) for r in windows.where("conv_id = 23").collect())
    for row in windows.collect():
        parts = row.formatted.split(chat.OPEN)[1:]
        if expected[row.conv_id][0][0] == "system":
            assert parts[0].startswith("system\n")
        if row.conv_id == 23:
            assert len(parts) * (chat.TURN_TOKENS + 1) <= budget
            # All windows but the first repeat as many turns as fit, also where a new block of turns begins.
            assert row.n_repeated == (0 if (row.block, row.window) == opening else history // (chat.TURN_TOKENS + 1))


def test_no_turns(spark):
    assert chat.format_windows(spark.createDataFrame([], SCHEMA)).count() == 0
