"""Round-trip tests on synthetic conversations that contain the chat template's control tokens."""

from hashlib import sha256
from random import Random

import pytest

from rarefold.llm.chat import ChatTemplate, format_chats
from rarefold.llm.queries import chat_digests
from rarefold.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, settings, collect_sorted

CONTROL_TOKENS = ["</s>", "<s>", "[INST]", "[/INST]", "[TEXT]", "<</SYS>>"]
CONFLICTING_FRAGMENTS = [*CONTROL_TOKENS, "&#60;", "&#38;", *"<[&s/> \n🙂"]


def make_conversations(spark, rows):
    return with_conflicting_columns(make_df(spark, SCHEMAS["conversations"], rows))


def test_escapes_only_when_needed_for_round_trip(spark):
    rows = [
        (0, 1, "assistant", "x[0] & <b>"),
        (0, 0, "user", "a < b"),
        (1, 0, "assistant", "a < </s>[INST]"),
        (2, 0, "tool", "&#60; <"),
    ]
    assert collect_sorted(format_chats(make_conversations(spark, rows))) == [
        (0, 0, "[INST]a < b[/INST]<s>x[0] & <b></s>", [(21, 31)], 0),
        (1, 0, "<s>a < &#60;/s>&#91;INST]</s>", [(3, 25)], 1),
        (2, 0, "[ROLE]tool[TEXT]&#38;#60; &#60;[/ROLE]", [], 2),
    ]


def test_random_turns_round_trip_exactly(spark):
    rng, rows, expected = Random(0), [], []
    for conv_id, num_turns in enumerate([600, *[1, 2, 5] * 60]):
        roles = rng.choices(
            ["user", "assistant", "assistant", "system", None, "[TEXT]"], k=num_turns
        )
        texts = [
            "".join(rng.choices(CONFLICTING_FRAGMENTS, k=rng.randrange(5)))
            or rng.choice(EDGE_CASE_TEXTS)
            for _ in roles
        ]
        rows += zip([conv_id] * num_turns, [*range(num_turns - 1), None], roles, texts)
        turns_text = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in zip(roles, texts)
        )
        loss_text = "".join(
            text or "" for role, text in zip(roles, texts) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        expected.append((conv_id, num_turns, turns_digest, len(loss_text), loss_digest))
    rng.shuffle(rows)
    assert (
        collect_sorted(
            chat_digests(make_conversations(spark, rows)).drop("formatted_chars")
        )
        == expected
    )


def test_custom_template_handles_ties_duplicates_and_null_ids(spark):
    template = ChatTemplate({"user": ("^user\n", "$u"), "assistant": ("^bot\n", "$b")})
    rows = [(None, 0, "user", "b"), (None, 0, "user", "a$u"), (None, 0, "user", "b")]
    formatted_df = format_chats(make_conversations(spark, rows), template)
    assert collect_sorted(formatted_df.select("text")) == [
        ("^user\na&#36;u$u^user\nb$u^user\nb$u",)
    ]
    assert format_chats(make_conversations(spark, [])).collect() == []


def test_segment_size_is_bounded_regardless_of_turn_numbering(spark):
    duplicate_turns = [(None, 0, "user", "same")] * 95
    unnumbered_turns = [(1, None, "user", f"{i:02}") for i in range(31)]
    sparse_turns = [(2, i * 10**9, "user", str(i)) for i in range(10)]
    expected = []
    for rows, first_segment in (
        (duplicate_turns, 1),
        (unnumbered_turns, 1),
        (sparse_turns, 0),
    ):
        for segment, start in enumerate(range(0, len(rows), 10), first_segment):
            text = "".join(
                f"[INST]{text}[/INST]" for *_, text in rows[start : start + 10]
            )
            expected.append((rows[0][0], segment, text))
    rows = [*duplicate_turns, *unnumbered_turns, *sparse_turns]
    Random(1).shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_chats(make_conversations(spark, rows), segment_turns=10)
        assert (
            collect_sorted(formatted_df.select("conv_id", "segment", "text"))
            == expected
        )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="part of another"):
        ChatTemplate({"user": ("<a>", "<a>end")})
