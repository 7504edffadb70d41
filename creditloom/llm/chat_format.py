"""Render conversations as training text, with round-trip validation.

Each turn is rendered, parsed and compared with its source, raising the escape level until they match.
This leaves ordinary text unchanged and prevents message content from injecting extra turns.
Only built-in Spark expressions are used.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.tables import prepare_join_side
from creditloom.operators.ordering import balanced_ranges, with_rank
from creditloom.operators.summaries import null_safe_join

MAX_TURNS_PER_ROW = 10_000


class EscapeLevel(IntEnum):
    """Which characters of a turn are escaped as numeric entities, such as ``&#60;`` for ``<``."""

    NONE = 0
    # The first character of each control string.
    CONTROL_STRINGS = 1
    # Every ampersand, and every character that can start a control string.
    CHARACTERS = 2


def _to_numeric_entity(character: str) -> str:
    return f"&#{ord(character)};"


def _special_characters(controls: Sequence[str]) -> list[str]:
    return ["&", *sorted({control[0] for control in controls})]


def _escape(value: Column, controls: Sequence[str], level: EscapeLevel) -> Column:
    for token in ((), controls, _special_characters(controls))[level]:
        value = F.replace(
            value, F.lit(token), F.lit(_to_numeric_entity(token[0]) + token[1:])
        )
    return value


def _unescape(value: Column, controls: Sequence[str]) -> Column:
    for character in reversed(_special_characters(controls)):
        value = F.replace(value, F.lit(_to_numeric_entity(character)), F.lit(character))
    return value


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(begin role after_role text end after_turn)*``.

    Roles and texts must not contain ``begin``, ``end`` or a ``reserved`` string; roles also exclude ``after_role``.
    """

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if any(
            not control or re.match(r"[&#;0-9]", control)
            for control in self._role_controls
        ):
            raise ValueError(
                "A marker can't be empty, or begin with a character that escapes are written with"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.end, *self.reserved

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._controls, self.after_role

    def render(self, turn: Column, level: EscapeLevel) -> Column:
        """Render a turn as an array of three strings: header, text and footer."""
        role = _escape(turn["role"], self._role_controls, level)
        header = F.concat(F.lit(self.begin), role, F.lit(self.after_role))
        return F.array(
            header,
            _escape(turn["text"], self._controls, level),
            F.lit(self.end + self.after_turn),
        )

    def unescape(self, text: Column) -> Column:
        """Restore a turn's original text from its rendered form."""
        return _unescape(text, self._controls)

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into an array of ``role, text`` structs in linear time.

        Malformed turns parse as null. The whole array is null if any text precedes the first turn.
        """
        footer = self.end + self.after_turn
        control_pattern = "|".join(map(re.escape, self._controls))

        def strip_footer(raw_turn: Column) -> Column:
            return F.when(
                raw_turn.endswith(footer),
                F.left(raw_turn, F.length(raw_turn) - len(footer)),
            )

        def split_fields(content: Column) -> Column:
            return F.when(
                ~content.rlike(control_pattern),
                F.split(content, re.escape(self.after_role), 2),
            )

        def build_turn(fields: Column) -> Column:
            return F.when(
                F.size(fields) == 2,
                _turn_struct(
                    _unescape(fields[0], self._role_controls), self.unescape(fields[1])
                ),
            )

        raw_turns = F.filter(
            F.split(transcript, re.escape(self.begin)), lambda _, i: i > 0
        )
        turns = F.transform(
            F.transform(F.transform(raw_turns, strip_footer), split_fields), build_turn
        )
        return F.when(transcript.startswith(self.begin) | (transcript == ""), turns)


CHAT_ML = ChatTemplate()


def _min_escape_level(template: ChatTemplate, turn: Column) -> Column:
    """Return the lowest escape level at which a turn round-trips; higher levels are evaluated only if needed."""

    def round_trips(level: EscapeLevel) -> Column:
        return template.parse(
            F.array_join(template.render(turn, level), "")
        ) == F.array(turn)

    return F.coalesce(
        *(F.when(round_trips(level), level.value) for level in EscapeLevel)
    )


def _split_long_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` column: null if the conversation fits in one row, otherwise the turn's ``rank // max_turns``."""
    long_conv_ids = prepare_join_side(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > max_turns)
        .select("conv_id")
    )
    unsplit_turns = turns.withColumn("part", F.lit(None).cast("long"))
    if long_conv_ids.isEmpty():
        return unsplit_turns
    long_conv_turns = null_safe_join(turns, long_conv_ids, ["conv_id"], "left_semi")
    ranked = with_rank(
        long_conv_turns,
        ["place", "role", "text"],
        ["conv_id"],
        balanced_ranges(long_conv_turns, ["place"]),
    )
    split_turns = ranked.select(
        *turns.columns, F.floor(F.col("rank") / max_turns).alias("part")
    )
    return null_safe_join(unsplit_turns, long_conv_ids, ["conv_id"], "left_anti").union(
        split_turns
    )


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = CHAT_ML,
    roles_to_train: Collection[str] = ("assistant",),
    max_turns_per_row: int = MAX_TURNS_PER_ROW,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, segments, escaped_turns``.

    ``segments`` is the loss mask: the ordered segments of ``text``, with ``loss`` true only for message content
    from ``roles_to_train``. The final text is parsed again, and the job fails if it differs from the source.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are preserved. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and empty input gives
    an empty result. Each conversation produces one row with a null ``part``. Conversations with more than
    ``max_turns_per_row`` turns are instead split into parts numbered from 0, which concatenate to the full text.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("place"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    escape_level = _min_escape_level(
        template, _turn_struct(F.col("role"), F.col("text"))
    )
    grouped = (
        _split_long_conversations(turns, max_turns_per_row)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("place", "role", "text", escape_level.alias("level"))
                )
            ).alias("turns")
        )
    )

    def build_segments(turn: Column) -> Column:
        segment_texts = F.coalesce(
            *(
                F.when(turn["level"] == level.value, template.render(turn, level))
                for level in EscapeLevel
            )
        )
        is_trained_role = turn["role"].isin(*roles_to_train)
        return F.transform(
            segment_texts,
            lambda text, i: F.struct(
                text.alias("text"), (is_trained_role & (i == 1)).alias("loss")
            ),
        )

    rendered = grouped.withColumn(
        "segments", F.flatten(F.transform("turns", build_segments))
    )
    text = F.array_join("segments.text", "")
    round_trips = template.parse(text) == F.transform(
        "turns", lambda turn: _turn_struct(turn["role"], turn["text"])
    )
    error_message = F.format_string(
        "The template is ambiguous: conversation %s does not parse back", "conv_id"
    )
    return rendered.select(
        "conv_id",
        "part",
        F.when(round_trips, text).otherwise(F.raise_error(error_message)).alias("text"),
        "segments",
        F.size(F.array_remove("turns.level", EscapeLevel.NONE.value)).alias(
            "escaped_turns"
        ),
    )


def summarise_chats(
    formatted: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse formatted chats and compute per-conversation counts and SHA-256 digests for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. Digests can't be merged, so the parts
    of a split conversation must be aggregated into a single row here.
    """
    turns = template.parse(F.col("text"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment["loss"])["text"], template.unescape
    )
    parsed = formatted.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        F.array_join(loss_texts, "").alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "trained")))
    reassembled = (
        parsed.filter("part IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_parts["lines"]),
            F.array_join(sorted_parts["trained"], ""),
            F.sum("formatted_chars"),
        )
    )
    conversations = parsed.filter("part IS NULL").drop("part").union(reassembled)
    return conversations.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
