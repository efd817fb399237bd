"""Chat formatting for training data with round-trip validation, using only DataFrame functions.

The grammar is ``conversation = BEGIN turn*`` and ``turn = ROLE role TEXT text END``. A deterministic parser splits
the rendered text on control strings and decodes escapes, which are character references such as ``&#60;``.
Each turn is rendered unescaped, parsed back and compared with its source. Escaping increases only while the two
differ: first control strings are escaped, then any character that could start a control string or an escape.
Ordinary text is therefore unchanged, and content cannot inject a turn. The concatenated text is validated again
at the end.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.functions.columns import bind_once
from foldline.llm.expressions import extract_spans, indices, null_to_empty
from foldline.operators.joins import lookup_join
from foldline.operators.ordering import running_totals
from foldline.runtime import materialize

PART_CHARS = 1_000_000
_CHAR_REFERENCE_CHARS = set("&#;0123456789")


def _to_char_reference(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that begin a conversation, a turn's role and its text, and that end a turn."""

    begin: str = "<s>"
    role: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self):
        markers = astuple(self)
        if any(
            sum(other.startswith(marker) for other in markers) > 1 for marker in markers
        ):
            raise ValueError(
                "No control string may be empty or the beginning of another."
            )
        if set(self._openers) & (
            _CHAR_REFERENCE_CHARS | {char for marker in markers for char in marker[1:]}
        ):
            raise ValueError(
                "A control string's first character may occur neither inside one nor in an escape."
            )

    @property
    def _openers(self) -> list[str]:
        return sorted({marker[0] for marker in astuple(self)})

    @property
    def escape_levels(self) -> list[dict[str, str]]:
        """Replacement maps from least to most aggressive escaping. The last always parses unambiguously."""
        marker_escapes = {
            marker: _to_char_reference(marker[0]) + marker[1:]
            for marker in astuple(self)
        }
        return [
            {},
            marker_escapes,
            {char: _to_char_reference(char) for char in ["&", *self._openers]},
        ]

    def unescape(self, content: Column) -> Column:
        """Decode escapes to restore the original content."""
        return _replace_all(
            content, {_to_char_reference(char): char for char in [*self._openers, "&"]}
        )

    def render_turn(self, turn: Column) -> Column:
        """A struct of an escaped ``role`` and ``text`` between the control strings."""
        return F.concat(
            F.lit(self.role),
            turn["role"],
            F.lit(self.text),
            turn["text"],
            F.lit(self.end),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a conversation into an array of ``role`` and ``text`` structs, or null if it is malformed."""
        marker_pattern = "|".join(map(re.escape, astuple(self)))
        markers = F.array_join(
            F.regexp_extract_all(formatted, F.lit(marker_pattern), 0), ""
        )

        def parse_turns(fields: Column) -> Column:
            n_turns = F.floor(F.size(fields) / 3).cast("int")
            turn_indices = indices(n_turns)
            ordered = markers == F.concat(
                F.lit(self.begin),
                F.repeat(F.lit(self.role + self.text + self.end), n_turns),
            )
            gaps_empty = F.forall(
                indices(n_turns + 1), lambda i: F.get(fields, 3 * i + 1) == ""
            )
            turns = F.transform(
                turn_indices,
                lambda i: _turn(*[self.unescape(fields[3 * i + j]) for j in (2, 3)]),
            )
            return F.when(ordered & (fields[0] == "") & gaps_empty, turns)

        return bind_once(F.split(formatted, marker_pattern), parse_turns)

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss mask span."""
        return F.transform(extract_spans(formatted, loss_spans), self.unescape)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_until_round_trip(source: Column, template: ChatTemplate) -> Column:
    """Escape a turn at the lowest level that round-trips through the parser."""

    def keep_if_round_trips(turn: Column) -> Column:
        parsed = template.parse(
            F.concat(F.lit(template.begin), template.render_turn(turn))
        )
        return F.when(parsed == F.array(source), turn)

    candidates = [
        _turn(_replace_all(source["role"], level), _replace_all(source["text"], level))
        for level in template.escape_levels
    ]
    return F.coalesce(
        *[bind_once(candidate, keep_if_round_trips) for candidate in candidates]
    )


def _assign_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add a ``part`` column: the total length of the conversation's earlier turns, floor-divided by ``part_chars``.

    Running totals are computed over range partitions, and only for the few conversations exceeding ``part_chars``.
    """
    lengths = turns.select(
        "conv_id",
        "turn",
        (F.length("source.role") + F.length("source.text") + 1).alias("chars"),
    )
    turn_sizes = materialize(
        lengths.groupBy("conv_id", "turn").agg(F.sum("chars").alias("chars"))
    )
    totals = turn_sizes.groupBy("conv_id").agg(
        F.sum("chars").alias("total"), F.count("*").alias("n")
    )
    large = lookup_join(
        turn_sizes,
        totals.filter(F.col("total") > part_chars),
        ["conv_id"],
        how="inner",
        frequency="n",
    )
    cumulative = running_totals(
        large, [F.asc_nulls_last("turn")], ["chars"], ["conv_id"]
    )
    parts = cumulative.select(
        "conv_id", "turn", F.floor(F.col("chars_before") / part_chars).alias("part")
    )
    return lookup_join(turns, parts, ["conv_id", "turn"], defaults={"part": 0})


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role``, ``text`` rows into one ``formatted`` text per conversation and ``part``.

    ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of each ``trained_role`` text, and
    ``n_escaped`` counts the turns that needed escaping. A failed round trip raises an error. A conversation has
    only part 0 unless it exceeds ``part_chars`` characters, in which case it is split between turn numbers into
    well-formed parts of about that size, so that no task has to hold the whole conversation.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are
    ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as separate turns. Nothing is
    truncated. Other columns are ignored, and empty input produces empty output. The text data is shuffled once.
    """
    sources = turns.select(
        "conv_id",
        "turn",
        _turn(null_to_empty("role"), null_to_empty("text")).alias("source"),
    )
    partitioned = _assign_parts(sources, part_chars).repartition("conv_id", "part")
    escaped = partitioned.withColumn(
        "escaped", _escape_until_round_trip(F.col("source"), template)
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "source"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    with_offsets = (
        escaped.withColumn("rendered", template.render_turn(F.col("escaped")))
        .withColumns(
            {
                "n_chars": F.length("escaped.text"),
                "is_escaped": F.col("escaped") != F.col("source"),
            }
        )
        .withColumn(
            "end",
            len(template.begin)
            + F.sum(F.length("rendered")).over(running_window)
            - len(template.end),
        )
    )
    span = F.struct((F.col("end") - F.col("n_chars")).alias("start"), "end")
    conversations = with_offsets.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("end", "rendered", "source"))).alias(
            "turns"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("source.role") == trained_role, span))
        ).alias("loss_spans"),
        F.count_if("is_escaped").alias("n_escaped"),
    )

    def validate_round_trip(formatted: Column) -> Column:
        error = F.raise_error(
            F.format_string(
                "Conversation %s is not recovered from its text.", "conv_id"
            )
        )
        return F.when(
            template.parse(formatted) == F.col("turns.source"), formatted
        ).otherwise(error)

    formatted = bind_once(
        F.concat(F.lit(template.begin), F.array_join("turns.rendered", "")),
        validate_round_trip,
    )
    return conversations.select(
        "conv_id", "part", formatted.alias("formatted"), "loss_spans", "n_escaped"
    )
