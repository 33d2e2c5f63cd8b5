"""Format conversations for training, using a finite-state machine over roles defined by a chat template.

The state is the role of the latest turn. The template defines the allowed transitions, the accepting states, and the
output on entering a state: text segments, each with a loss mask flag. Output depends only on the current state, so
text is formatted without a shuffle, and only roles are shuffled to validate transitions. Validation runs in slices,
so a conversation of any length is distributed across tasks.

A conversation consists of the rows sharing a ``conv_id`` (null counts as an ID), ordered by ``turn`` with nulls last
and ties broken by role, then text. Duplicate rows are separate turns. A null ``text`` or ``role`` is treated as empty.
Text is never truncated or split, empty input produces empty output, and other columns are ignored.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter, or_
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.execution import materialize
from tickloom.llm.frames import sanitized_text
from tickloom.operators.series import Series

_ROLE_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, the URL-encoded role, ``separator``, the text and ``closing``.

    Within the text, the ``escape`` character is doubled and is inserted after the first character of any string in
    ``controls``. Text therefore cannot open or close a turn, and escaping is reversible. The loss mask includes only
    the text of ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape must be one character, and control strings two or more others"
            )
        overlaps = any(
            self.closing.endswith(self.closing[:end])
            for end in range(1, len(self.closing))
        )
        if overlaps or not any(control in self.closing for control in self.controls):
            raise ValueError(
                "the closing must hold a control string, and must not end as it begins"
            )
        if not re.match(r"[^\w.*%+-]", self.separator, re.ASCII):
            raise ValueError(
                "the separator must begin with a character that URL-encoding leaves out"
            )

    def escaped(self, text: Column) -> Column:
        """Escape control strings and the escape character in the text."""
        lookarounds = [
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        pattern = "|".join([f"(?={re.escape(self.escape)})", *lookarounds])
        needs_escaping = reduce(
            or_, (text.contains(reserved) for reserved in (self.escape, *self.controls))
        )
        return F.when(
            needs_escaping, F.regexp_replace(text, pattern, "\\" + self.escape)
        ).otherwise(text)

    def unescaped(self, text: str) -> str:
        """Remove the escape characters added by ``escaped``."""
        return re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each formatted turn. Raises ValueError on malformed or incomplete turns."""
        *turns, remainder = formatted.split(self.closing)
        if remainder or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError("the text does not follow the template")
        for turn in turns:
            role, text = turn.removeprefix(self.opening).split(self.separator, 1)
            yield unquote_plus(self.unescaped(role)), self.unescaped(text)

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from ``state`` to ``role`` is allowed. The initial state is null."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of structs with ``text`` and ``loss`` fields."""
        header = F.concat(
            F.lit(self.opening), self.escaped(F.url_encode(role)), F.lit(self.separator)
        )
        parts = [
            (header, False),
            (self.escaped(text), role.isin(*self.trained_roles)),
            (self.closing, False),
        ]
        return F.array(
            *(
                F.struct(F.lit(part).alias("text"), F.lit(loss).alias("loss"))
                for part, loss in parts
            )
        )


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    role = F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role")
    turn = F.col("turn").cast("long")
    sort_key = F.struct(
        turn.isNull().alias("unnumbered"),
        F.coalesce(turn, F.lit(0)).alias("number"),
        role,
    ).alias("place")
    return conversations.select(
        F.col("conv_id").cast("long"), sort_key, role, sanitized_text()
    )


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each turn as ``conv_id``, ``place``, ``role`` and ``segments``. The sort key is ``(place, segments)``.

    Conversations with an invalid turn order are also formatted; use ``check_turn_order`` to identify them.
    """
    segments = template.segments(F.col("role"), F.col("text")).alias("segments")
    return _normalize_turns(conversations).select("conv_id", "place", "role", segments)


def check_turn_order(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate each conversation's turn order, returning ``conv_id``, ``valid`` and the first ``error``, if any."""
    partition_keys = {
        "anonymous": F.col("conv_id").isNull(),
        "conversation": F.coalesce("conv_id", F.lit(0)),
    }
    order_cols = ["unnumbered", "number", "role"]
    # Aggregate rows with the same turn and role before sorting. A count above 1 implies a self-transition.
    role_counts = materialize(
        _normalize_turns(conversations)
        .select("conv_id", "place.*")
        .groupBy("conv_id", *order_cols)
        .count()
    )
    transitions = Series.of(
        role_counts.withColumns(partition_keys),
        list(partition_keys),
        order_cols,
        lag={"state": "role"},
    ).to_frame()
    state = F.col("state")
    role = F.col("role")
    sort_key = F.struct(*order_cols)
    error = (
        F.when(
            ~template.allows(state, role) & state.isNull(),
            F.format_string("begins with '%s'", role),
        )
        .when(
            ~template.allows(state, role),
            F.format_string("'%s' follows '%s'", role, state),
        )
        .when(
            ~template.allows(role, role) & (F.col("count") > 1),
            F.format_string("'%1$s' follows '%1$s'", role),
        )
    )
    last_role = F.max_by(role, sort_key)
    first_error = F.coalesce(
        F.min_by(error, F.when(error.isNotNull(), sort_key)),
        F.when(
            ~last_role.isin(*template.last_roles),
            F.format_string("ends with '%s'", last_role),
        ),
    )
    return transitions.groupBy("conv_id").agg(
        first_error.isNull().alias("valid"), first_error.alias("error")
    )


def _summarize_conversation(turns: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescaped(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def summarize_formatted_turns(
    formatted_turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and summarize formatted turns, to audit that formatting is lossless and the loss mask is correct.

    Returns one row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss mask) and ``formatted_chars``.
    SHA-256 is sequential, so each conversation is streamed through a single task, one turn at a time.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (
                (conv_id, *_summarize_conversation(turns, template))
                for conv_id, turns in conversations
            ),
            1000,
        ):
            yield pa.record_batch(list(zip(*rows)), _SUMMARY_SCHEMA)

    sorted_turns = formatted_turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "segments"
    )
    return sorted_turns.select("conv_id", "segments").mapInArrow(
        summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def audit_formatting(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format all conversations and join the ``summarize_formatted_turns`` output with the turn order validation."""
    summaries = summarize_formatted_turns(
        format_turns(conversations, template), template
    )
    validation_results = check_turn_order(conversations, template).withColumnRenamed(
        "conv_id", "checked_id"
    )
    return summaries.join(
        validation_results, F.col("conv_id").eqNullSafe(F.col("checked_id"))
    ).drop("checked_id")
