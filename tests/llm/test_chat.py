"""Chat events fold into final messages, and formatted texts come back exactly."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from skewkit.llm.chat import format_chats, parse, read_chats, render

SCHEMA = "conv_id long, seq long, message long, kind string, role string, text string, turns int"
# Made-up fragments that imitate the template's control strings.
PIECES = st.lists(st.sampled_from(["[", "<", "\\", "/", "INST]", "s>", "</s>", "[INST] ", " ", "\n", "é", "ok"])).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a\\n\nb[INST]"]), PIECES)))
def test_any_turns_come_back(turns):
    text, mask = render(turns)
    assert parse(text) == turns
    assert len(mask) == sum(role == "assistant" for role, _ in turns)


def test_events_fold_into_final_messages(spark):
    # A made-up log: a regenerated answer, a late edit, an event delivered twice, and odd rows.
    log = [
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hi "), (1, 3, 1, "delta", None, "you"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "bad"), (1, 6, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, "go"), (1, 7, 2, "delta", None, "go"), (1, 8, 2, "delta", None, "od</s>"),
        (1, 9, 1, "edit", None, "Hello"), (2, 1, 1, "start", None, None), (2, None, 5, "delta", "assistant", None),
        (None, 3, 1, "delta", "assistant", "x" * 300_000),
    ]
    events = spark.createDataFrame([(*e, 0) for e in reversed(log)], SCHEMA)
    found = {r["conv_id"]: r for r in read_chats(format_chats(events)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "Hello"), ("assistant", "good</s>")]
    assert found[1]["loss_text"] == "good</s>"
    assert [tuple(t) for t in found[2]["turns"]] == [("assistant", ""), ("", "")]
    assert found[None]["loss_text"] == "x" * 300_000 and found[None]["formatted_chars"] == 300_007
    assert format_chats(events.limit(0)).collect() == []
