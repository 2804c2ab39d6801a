"""Render conversations as training text that parses back into the same turns.

    conversation := turn*
    turn         := opening(role) content closing(role)
                  | OTHER_OPENING content OTHER_SEPARATOR content OTHER_CLOSING

Content must not contain control strings, since they could inject or terminate a turn. Every
rendering is therefore validated by a round trip: it is parsed and compared with its source.
Escaping levels are tried in order until one passes: none, then control strings only, then every
character that could start a control string or an escape. An escape is a character reference such
as `&#60;`. Ordinary text is thus left unchanged. Everything runs as native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefold.functions.columns import column, named_struct
from rarefold.llm.expressions import let, running_sum
from rarefold.operators.joins import null_safe_join
from rarefold.runtime.scratch import materialize, release

NO_ESCAPES, CONTROL_STRINGS, ALL_LEADS = ESCAPINGS = range(3)
SEGMENT_TURNS = 256

_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing `markers` per role. Unlisted roles are rendered by name using `other`."""

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(left in right for left, right in permutations(self._controls, 2)):
            raise ValueError(
                "No control string may be empty, repeated or part of another"
            )
        if set(self._leads) & set("&#;0123456789"):
            raise ValueError(
                "No control string may start with a character of an escape"
            )

    def render(self, turns: Column, escape_level: int) -> Column:
        """Render an array of turns as a struct of `text`, trained-role `loss_spans` and `escaping`."""

        def render_turn(turn: Column) -> Column:
            role_name = self._escape(turn["role"], escape_level)
            fallback_opening = F.concat(
                F.lit(self.other[0]), role_name, F.lit(self.other[1])
            )
            opening, closing = (
                _map_values(
                    turn["role"],
                    {role: pair[side] for role, pair in self.markers.items()},
                )
                for side in (0, 1)
            )
            return named_struct(
                opening=F.coalesce(opening, fallback_opening),
                content=self._escape(turn["text"], escape_level),
                closing=F.coalesce(closing, F.lit(self.other[2])),
                trained=turn["role"] == self.trained_role,
            )

        def concat_turn(turn: Column) -> Column:
            return F.concat(turn["opening"], turn["content"], turn["closing"])

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - F.length(turn["closing"])
            return F.when(
                turn["trained"],
                named_struct(start=end - F.length(turn["content"]), end=end),
            )

        def assemble_conversation(rendered: Column) -> Column:
            end_offsets = running_sum(
                F.transform(rendered, lambda turn: F.length(concat_turn(turn)))
            )
            return named_struct(
                text=F.concat_ws("", F.transform(rendered, concat_turn)),
                loss_spans=F.array_compact(
                    F.zip_with(rendered, end_offsets, get_loss_span)
                ),
                escaping=escape_level,
            )

        return let(F.transform(turns, render_turn), assemble_conversation)

    def parse(self, text: Column) -> Column:
        """Parse rendered text into turns (`role`, `text`), skipping anything the grammar rejects."""
        lead_chars = re.escape("".join(self._leads))
        content = f"(?:[^{lead_chars}]++|(?!{_regex_alternation(self._controls)})[{lead_chars}])*+"
        start, separator, end = self.other
        roles = {opening: role for role, (opening, _) in self.markers.items()}
        opening = f"{_regex_alternation(roles)}|{re.escape(start)}{content}{re.escape(separator)}"
        closing = _regex_alternation(
            [end, *(closing for _, closing in self.markers.values())]
        )
        pattern = F.lit(f"({opening})({content})(?:{closing})")

        def parse_turn(header: Column, body: Column) -> Column:
            role_name = F.substring(
                header, len(start) + 1, F.length(header) - len(start + separator)
            )
            role = F.coalesce(_map_values(header, roles), self.unescape(role_name))
            return named_struct(role=role, text=self.unescape(body))

        return F.zip_with(
            *(F.regexp_extract_all(text, pattern, group) for group in (1, 2)),
            parse_turn,
        )

    def unescape(self, content: Column) -> Column:
        """Decode the escapes in rendered content to restore the original text."""
        for character in (*self._leads, "&"):
            content = F.replace(
                content, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return content

    def _escape(self, content: Column, escape_level: int) -> Column:
        if escape_level == CONTROL_STRINGS:
            for lead_char in self._leads:
                pattern = (
                    f"(?={_regex_alternation(self._controls)}){re.escape(lead_char)}"
                )
                content = F.regexp_replace(
                    content, pattern, _to_char_reference(lead_char)
                )
        elif escape_level == ALL_LEADS:
            for character in ("&", *self._leads):
                content = F.replace(
                    content, F.lit(character), F.lit(_to_char_reference(character))
                )
        return content

    @property
    def _controls(self) -> list[str]:
        return [
            marker
            for markers in (*self.markers.values(), self.other)
            for marker in markers
        ]

    @property
    def _leads(self) -> list[str]:
        return sorted({control[0] for control in self._controls})


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render conversations as `conv_id`, `segment`, `text`, `loss_spans` and the `escaping` used.

    A conversation of up to `segment_turns` turns produces one row, with segment 0. Longer ones are
    split across tasks into segments of that many turns, numbered from 1 regardless of the turn
    numbers. Concatenating the segments in order gives the full text. Each loss span holds the
    `start` and exclusive `end` of one trained-role turn's content, in code points of the segment.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text; duplicate rows become duplicate turns. Rows with a null conversation id form one
    conversation. Empty input gives empty output, and other columns are ignored.
    """
    template = template or ChatTemplate()
    turn_number = F.coalesce(column(turn_col).cast("long"), F.lit(2**63 - 1))
    role, text = (F.coalesce(column(name), F.lit("")) for name in (role_col, text_col))
    entries = turns.select(
        column(conv_col).alias("conv_id"),
        named_struct(number=turn_number, turn=named_struct(role=role, text=text)).alias(
            "entry"
        ),
    )
    source = F.col("source")

    def validate_round_trip(rendered: Column) -> Column:
        return F.when(template.parse(rendered["text"]) == source, rendered)

    attempts = [
        let(template.render(source, level), validate_round_trip) for level in ESCAPINGS
    ]
    first_valid = F.coalesce(
        *attempts, F.raise_error("The template cannot render a conversation")
    )
    return (
        _with_segment(entries, segment_turns)
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("entry"))["turn"].alias("source"))
        .select("conv_id", "segment", F.inline(F.array(first_valid)))
    )


def _with_segment(entries: DataFrame, segment_turns: int) -> DataFrame:
    """Add the `segment` of each `entry`. Only rows of long conversations need to be ranked."""
    turn_counts = entries.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > segment_turns).select("conv_id"), "long"
    )
    short, long = (
        null_safe_join(entries, long_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    segmented = _with_turn_rank(long).select(
        "conv_id", "entry", 1 + F.floor(F.col("rank") / segment_turns)
    )
    return short.withColumn("segment", F.lit(0)).union(segmented)


def _with_turn_rank(entries: DataFrame) -> DataFrame:
    """Add the zero-based `rank` of each `entry` within its conversation, using a distributed sort."""
    # A unique row id acts as a tiebreaker, so the sort can split duplicate rows across partitions.
    with_row_id = materialize(
        entries.withColumn("place", F.monotonically_increasing_id()), "turns"
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered = with_row_id.orderBy("conv_id", "entry", "place").withColumns(
        position_cols
    )
    ordered = materialize(ordered, "ordered-turns")
    release(with_row_id)

    partition_stats = ordered.groupBy("conv_id", "part").agg(
        F.count("*").alias("rows"), F.max("place").alias("last")
    )
    running_count = F.sum("rows").over(Window.partitionBy("conv_id").orderBy("part"))
    offsets = partition_stats.select(
        "conv_id", "part", (running_count - 1 - F.col("last")).alias("shift")
    )
    with_offset = null_safe_join(ordered, offsets, ["conv_id", "part"])
    return with_offset.select(
        "conv_id", "entry", (F.col("place") + F.col("shift")).alias("rank")
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _regex_alternation(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))


def _map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    empty_case = F.when(F.lit(False), "")
    return reduce(
        lambda acc, key: acc.when(col == key, mapping[key]), mapping, empty_case
    )
