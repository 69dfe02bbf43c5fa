"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from minutebars.llm.chat import format_turns, summarize_formatted_turns
from minutebars.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, Role
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}

TAGGED_TEMPLATE = ChatTemplate(
    "",
    {
        "user": Role("<|user|>\n", "<|end|>\n", ["assistant"], may_start=True),
        "assistant": Role(
            "<|bot|>\n", "<|end|>\n", ["user"], may_end=True, loss_on_text=True
        ),
    },
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA).repartition(3))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_segments_and_loss_flags(spark):
    rows = [(1, 5, "assistant", "ok </s>"), (1, 2, "user", "[INST] \\")]
    formatted = format_turns(make_turns_df(spark, rows)).orderBy("position").collect()
    segments = [segment for row in formatted for segment in row.segments]
    full_text = "".join(segment.text for segment in segments)
    assert full_text == r"<s>[INST] [\INST] \\ [/INST][ANSWER] ok <\/s></s>"
    assert [segment.text for segment in segments if segment.loss] == [r"ok <\/s>"]


@pytest.mark.parametrize("block_turns", [256, 2])
def test_state_machine_reports_all_validation_errors(spark, block_turns):
    errors = {
        "suaua": {},
        "ua": {},
        "uau": {2: "unfinished"},
        "aua": {0: "out of order"},
        "uuaasua": {1: "out of order", 3: "out of order", 4: "out of order"},
        "u?a": {1: "unknown role"},
    }
    turns = [
        (conv_id, turn, roles)
        for conv_id, roles in enumerate(errors)
        for turn in range(len(roles))
    ]
    rows = [(conv_id, turn, ROLES[roles[turn]], "x") for conv_id, turn, roles in turns]
    formatted = format_turns(make_turns_df(spark, rows), block_turns=block_turns)
    expected = [
        (conv_id, turn, errors[roles].get(turn)) for conv_id, turn, roles in turns
    ]
    assert_same_rows(formatted.drop("segments"), expected)


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(12)
    fragments = [*template.controls, "\\", "<", "[", " ", "\n", "$0", "ok"]
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
    roles = ["user", "assistant", "system", "[TEXT]\\", None]
    choices = [None, 1, 1, 1, 2, 3], [None, *range(-9, 90)], roles
    rows = [(*map(rng.choice, choices), text) for text in texts]
    rows += rows[:9]
    formatted = format_turns(make_turns_df(spark, rows), template, block_turns=8)

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        sort_key = turn is None, turn or 0, role is None
        conversations[conv_id].append((*sort_key, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        messages = [entry[-2:] for entry in sorted(turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        expected.append(
            (conv_id, len(turns), digest, len(loss_text), sha256(loss_text))
        )
    assert_same_rows(
        summarize_formatted_turns(formatted, template).drop(
            "formatted_chars", "n_faults"
        ),
        expected,
    )
    bodies = [row.segments[-2].text for row in formatted.collect()]
    assert not any(token in body for body in bodies for token in template.controls)


def test_rejects_ambiguous_role_prefixes():
    with pytest.raises(ValueError, match="prefix"):
        ChatTemplate(
            "", {"user": Role("<a>", "", []), "assistant": Role("<a> ", "", [])}
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted_turns(format_turns(make_turns_df(spark, []))).collect()
        == []
    )
