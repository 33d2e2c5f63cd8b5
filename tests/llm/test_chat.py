"""Round-trip tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from itertools import groupby
from operator import itemgetter

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, records, values
from tickloom.llm.chat import (
    ChatTemplate,
    audit_formatting,
    check_turn_order,
    format_turns,
)

BRACKET_TEMPLATE = ChatTemplate(
    "[turn ", "] ", "[end]", ("[turn", "[end]"), "\\", trained_roles=("assistant",)
)


def make_conversations(spark, rows):
    row_dicts = (dict(zip(["conv_id", "turn", "role", "text"], row)) for row in rows)
    return make_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", row_dicts
    ).repartition(3)


def summary(conv_id, turns):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns = [(role or "", text or "") for *_, role, text in turns]
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        digest("".join(f"{r}\n{t}\n" for r, t in turns)),
        len(loss_text),
        digest(loss_text),
    )


def assert_summaries_match(result, rows):
    actual = values(
        result, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )
    assert actual == [
        summary(*conversation) for conversation in groupby(rows, itemgetter(0))
    ]


def test_format_turns_returns_segments_with_loss_mask(spark):
    turns = format_turns(
        make_conversations(
            spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|im_end|>␛")]
        )
    )
    segments = [
        tuple(segment.values())
        for row in records(turns.orderBy("place"))
        for segment in row["segments"]
    ]
    assert segments == [
        ("<|im_start|>user\n", False),
        ("hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("a<␛|im_end|>␛␛", True),
        ("<|im_end|>\n", False),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_control_tokens_in_text_and_role_are_escaped(spark, template):
    rng = random.Random(0)
    parts = [
        *template.controls,
        template.closing,
        template.separator,
        template.escape,
        *"<|[%+é\U0001f600",
        "user",
    ]

    def fuzz_text():
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    rows = [
        (n, turn, rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
        for n in range(60)
        for turn in range(n)
    ]
    assert_summaries_match(
        audit_formatting(make_conversations(spark, rows), template), rows
    )


def test_reports_first_invalid_role_transition_across_slices(spark, slice_size):
    slice_size(20)
    role_sequences = [
        ["system", *["user", "assistant"] * 150],
        [*["user", "assistant"] * 100, "assistant", "system"],
        ["assistant"],
        ["user", "assistant", "user"],
        ["user", "assistant", "tool", "tool", "assistant"],
        ["user", None],
    ]
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    rows += [(9, 0, "user", ""), (9, 0, "user", ""), (9, 1, "assistant", "")]
    assert values(
        check_turn_order(make_conversations(spark, rows)),
        "valid",
        "error",
        order="conv_id",
    ) == [
        (True, None),
        (False, "'assistant' follows 'assistant'"),
        (False, "begins with 'assistant'"),
        (False, "ends with 'user'"),
        (True, None),
        (False, "'' follows 'user'"),
        (False, "'user' follows 'user'"),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 0, "user", None),
        (None, 1, "assistant", "long " * 400_000),
        (0, -1, None, ""),
        *[(0, 0, "assistant", "twice")] * 2,
        (0, 0, "user", "tied"),
        (0, None, "assistant", "unnumbered"),
    ]
    result = audit_formatting(with_conflicting_columns(make_conversations(spark, rows)))
    assert_summaries_match(result, rows)
    assert values(result, "valid", order="conv_id") == [True, False]


@pytest.mark.parametrize(
    "settings",
    [{"escape": "<"}, {"closing": "\n"}, {"separator": "a"}, {"controls": ("#",)}],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)
