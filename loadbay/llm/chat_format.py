"""Format conversations as training text with turn markers, reversible escaping and a loss mask.

Turns come from :func:`loadbay.llm.chat_layouts.normalize_turns` and are grouped by conversation in a
single shuffle. :mod:`~loadbay.llm.chat_pieces` runs both steps for conversations of any length.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from loadbay.llm.columns import let
from loadbay.llm.markers import validate_markers
from loadbay.plans.evaluation import evaluate_once

# Opening and closing turn markers for each role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and escaping rules for formatting a conversation.

    A role with no entry in ``markers`` is written as its name and text, delimited by the ``named`` markers.

    In texts and role names, backslashes are doubled and a backslash is inserted after the first character
    of every control string, so message content cannot close a turn. ``reserved`` lists extra strings to escape.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    reserved: tuple[str, ...] = ()
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        validate_markers(self.controls)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def closers(self) -> list[str]:
        return sorted({self.named[2], *(closer for _, closer in self.markers.values())})

    @property
    def controls(self) -> list[str]:
        return [
            *(opener for opener, _ in self.markers.values()),
            *self.named[:2],
            *self.closers,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        # A lookahead on the few possible first characters is much faster than trying every control string.
        first_chars = re.escape(
            "".join(sorted({"\\", *(control[0] for control in self.controls)}))
        )
        return regexp_replace(
            text, rf"(?=[{first_chars}])(?:\\|{'|'.join(patterns)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def frame(self, role: Column) -> Column:
        """Return a struct of the ``opener`` and ``closer`` markers for a turn with the given role."""

        def marker_struct(opener: Column, closer: str) -> Column:
            return struct(opener.alias("opener"), lit(closer).alias("closer"))

        frame = marker_struct(
            concat(lit(self.named[0]), self.escape(role), lit(self.named[1])),
            self.named[2],
        )
        for name, (opener, closer) in self.markers.items():
            frame = when(role == name, marker_struct(lit(opener), closer)).otherwise(
                frame
            )
        return frame


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    positions_per_piece: int | None = None,
) -> DataFrame:
    """Return the ``formatted`` text and ``loss_spans`` for each ``conv_id`` and ``piece``.

    ``turns_df`` must have conv_id, position and turns columns. Each span holds the ``start`` and ``end``
    UTF-8 byte offsets of the text of a turn in ``loss_roles``, excluding its markers. By default a
    conversation is a single string (piece 0), limited to 2 GB. For larger ones, set ``positions_per_piece``
    to split them into pieces that are built by separate tasks and concatenate to the same text.

    Records are ordered by position, nulls last, with ties broken by role and then text. Duplicates are
    kept. Records with a null conv_id form one conversation. Records without turns are skipped, and
    empty input yields no rows. A record with an unknown layout raises an error, since its conversation
    would be incomplete. Filter on ``layout`` first to drop such records instead.
    """
    position = coalesce(col("position").cast("long"), lit(2**63 - 1))
    piece = (
        call_function("div", position, lit(positions_per_piece))
        if positions_per_piece
        else lit(0)
    )
    layout_error = raise_error(
        format_string("a record of conversation %s has no known layout", "conv_id")
    )

    def apply_template(turn: Column) -> Column:
        role = turn["role"]
        frame = template.frame(turn["role"])
        return struct(
            role.alias("role"),
            template.escape(turn["text"]).alias("text"),
            frame["opener"].alias("opener"),
            frame["closer"].alias("closer"),
            role.isin(list(template.loss_roles)).alias("in_loss"),
        )

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["opener"], turn["text"], turn["closer"])

    keyed_df = turns_df.select(
        "conv_id",
        position.alias("position"),
        piece.cast("long").alias("piece"),
        "turns",
    )
    keys = ["conv_id", "piece"] if positions_per_piece else ["conv_id"]
    partitioned_df = (
        keyed_df.withColumn("said", coalesce("turns", layout_error))
        .drop("turns")
        .repartition(*keys)
    )
    records_df = evaluate_once(
        partitioned_df, "turns", transform("said", apply_template)
    )
    records_df = records_df.where(size("turns") > 0)
    text = concat_ws("", transform("turns", serialize_turn))
    # Break ties on the unescaped turns, since escaping would change the sort order.
    window = Window.partitionBy(*keys).orderBy("position", "said")
    start_offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    offsets_df = records_df.withColumn("size", octet_length(text)).withColumn(
        "start", start_offset
    )
    record = struct(
        "start",
        text.alias("text"),
        _compute_loss_spans(col("turns"), col("start")).alias("spans"),
    )
    grouped_df = offsets_df.groupBy("conv_id", "piece").agg(
        sort_array(collect_list(record)).alias("records")
    )
    return grouped_df.select(
        "conv_id",
        "piece",
        concat_ws("", "records.text").alias("formatted"),
        flatten("records.spans").alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into (role, text) turns using only its markers."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), template.unescape(text).alias("text"))

    def parse_segment(segment: Column) -> Column:
        opener, separator, _ = template.named
        role_name = substr(substring_index(segment, separator, 1), lit(len(opener) + 1))
        parsed = build_turn(
            template.unescape(role_name), substring_index(segment, separator, -1)
        )
        for role, (opener, _) in template.markers.items():
            role_turn = build_turn(lit(role), substr(segment, lit(len(opener) + 1)))
            parsed = when(segment.startswith(opener), role_turn).otherwise(parsed)
        return parsed

    return transform(
        array_remove(split(formatted, _alternation_pattern(template.closers)), ""),
        parse_segment,
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def slice_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda s: substring(data, s["start"] + 1, s["end"] - s["start"]).cast(
                "string"
            ),
        )

    return template.unescape(concat_ws("", let(formatted.cast("binary"), slice_spans)))


def parse_formatted(
    pieces_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted text into a ``transcript`` of role and text lines, its ``loss`` text and size metrics."""
    parsed_df = evaluate_once(
        pieces_df, "turns", parse_turns(col("formatted"), template)
    )
    loss_df = evaluate_once(
        parsed_df,
        "loss",
        extract_loss_text(col("formatted"), col("loss_spans"), template),
    )
    transcript = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return loss_df.select(
        "conv_id",
        "piece",
        concat_ws("", transcript).alias("transcript"),
        "loss",
        size("turns").cast("long").alias("n_turns"),
        length("loss").cast("long").alias("loss_chars"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def describe_formatted(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each unsplit conversation and return sizes and digests for validating it against its source."""
    return parse_formatted(conversations_df, template).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _compute_loss_spans(turns: Column, start_offset: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + octet_length(turn["opener"])
        end = start + octet_length(turn["text"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["in_loss"], appended).otherwise(acc["spans"])
        return struct(
            (end + octet_length(turn["closer"])).alias("at"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start:int,end:int>>").alias("spans")
    return aggregate(
        turns,
        struct(start_offset.cast("int").alias("at"), empty_spans),
        accumulate_spans,
    )["spans"]


def _alternation_pattern(strings: Sequence[str]) -> str:
    first_chars = re.escape("".join(sorted({string[0] for string in strings})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, strings))})"
