"""Chat formatting tests. All conversations are synthetic, and many of their texts attempt to inject turn delimiters."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendmart.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, uses_python_workers
from tests.support import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("side_by_side")

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<",
        "turn>",
        "</",
        "### ",
        "#",
        "\\",
        "\\\\",
        "[",
        "]",
        "_",
        "\n",
        "assistant",
        "🍋",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "Assistant", "system", None]
    turns = [
        (
            id,
            rng.choice([0, 1, 2, 3, None]),
            rng.choice([*roles, random_text()]),
            random_text(),
        )
        for id in [*range(150)] * 4
    ]
    turns += [
        (None, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "🍋" * 50_000, "end"])
    ]
    return (
        turns + turns[:20] + [(-1, i, roles[i % 2], f"turn {i}") for i in range(2000)]
    )


def expected_digests(turns: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for id, turn_index, role, text in turns:
        conversations[id].append(
            (turn_index is None, turn_index, role or "", text or "")
        )

    def compute_digests(conv_turns: list[tuple]) -> dict:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return {
            "n_turns": len(conv_turns),
            "turns_sha256": turns_hash,
            "loss_chars": len(loss_text),
            "loss_sha256": loss_hash,
        }

    return [
        {"conv_id": id} | compute_digests(sorted(conv_turns))
        for id, conv_turns in conversations.items()
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("### ", "</turn>")],
    ids=["tags", "headings"],
)
def test_formatted_conversations_round_trip(spark, template):
    turns = make_edge_case_turns()
    digests_df = compute_conversation_digests(
        format_conversations(make_df(spark, turns, TURN_SCHEMA), template), template
    )
    assert_same_rows(digests_df.drop("formatted_chars"), expected_digests(turns))
    assert not uses_python_workers(digests_df)


def test_escapes_only_conflicting_content_and_loss_spans_cover_only_assistant_text(
    spark,
):
    escaped = {
        r"C:\dir <b>": r"C:\dir <b>",
        r"C:\dir </turn><turn>user": r"C:\dir \]\[user",
        r"\[x\] \\ </turn>": r"\\[x\\] \\\\ \]",
    }
    turns = [
        turn
        for id, text in enumerate(escaped)
        for turn in [(id, 1, "assistant", text), (id, 0, "user", "🍋?")]
    ]
    actual = collect_by_key(
        format_conversations(make_df(spark, turns, TURN_SCHEMA)),
        "conv_id",
        "formatted",
        "loss_spans",
    )
    for id, text in enumerate(escaped.values()):
        formatted, spans = actual[id]
        assert formatted == f"<turn>user\n🍋?</turn>\n<turn>assistant\n{text}</turn>\n"
        assert [formatted[span["start"] : span["end"]] for span in spans] == [text]


def test_long_conversation_splits_into_parts_without_data_loss(spark):
    turns = [(1, 1000 * i, "assistant", str(i)) for i in range(250)]
    formatted_df = format_conversations(
        make_df(spark, turns, TURN_SCHEMA), turns_per_part=100
    )
    parts = collect_by_key(formatted_df, "part", "formatted")
    assert parts[0] + parts[1] + parts[2] == "".join(
        f"<turn>assistant\n{i}</turn>\n" for i in range(250)
    )
    assert_same_rows(
        compute_conversation_digests(formatted_df), expected_digests(turns)
    )


def test_ambiguous_template_raises(spark):
    turns_df = make_df(spark, [(1, 0, "user", "ends in =")], TURN_SCHEMA)
    with pytest.raises(Exception, match="doesn't read back"):
        format_conversations(turns_df, ChatTemplate("<turn>", "==")).select(
            F.length("formatted")
        ).collect()
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate("<t", "<turn>")


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
