"""Format conversations of any length by splitting them into pieces with a bounded record count.

Conversation ids can be heavily skewed: a default id in a log or a runaway agent can put a third of all
records in one conversation, so records are counted first. Short conversations are formatted whole after
one shuffle. Records of long conversations are range-partitioned, sorted and numbered, which spreads them
across all tasks regardless of their positions, even if they are all identical.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    xxhash64,
)

from loadbay.llm.chat_format import (
    ChatTemplate,
    describe_formatted,
    format_conversations,
    parse_formatted,
)
from loadbay.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from loadbay.llm.digests import compute_concat_digests
from loadbay.llm.scratch import store
from loadbay.plans.joins import lookup_join
from loadbay.plans.ordering import number_rows
from loadbay.plans.staging import stage

MAX_RECORDS_PER_CHUNK = 128

_SIZE_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


@dataclass(frozen=True)
class FormattedChats:
    """Output of :func:`~loadbay.llm.chat_format.format_conversations`, separated by conversation length.

    ``whole`` has one row per short conversation. ``cut`` has the pieces of long ones, or is None if there are none.
    """

    whole: DataFrame
    cut: DataFrame | None
    template: ChatTemplate

    @property
    def pieces(self) -> DataFrame:
        """All rows. Concatenate a conversation's pieces in ``piece`` order to get its full text."""
        return self.whole if self.cut is None else self.whole.union(self.cut)

    def describe(self) -> DataFrame:
        """Compute :func:`~loadbay.llm.chat_format.describe_formatted` per conversation, parsing pieces separately."""
        summary_df = describe_formatted(self.whole, self.template)
        if self.cut is None:
            return summary_df
        parsed_df = store(parse_formatted(self.cut, self.template))
        sizes_df = parsed_df.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in _SIZE_COLUMNS)
        )
        digests_df = compute_concat_digests(
            parsed_df,
            "conv_id",
            "piece",
            {"turns_sha256": "transcript", "loss_sha256": "loss"},
        )
        joined_df = sizes_df.join(
            digests_df.withColumnRenamed("conv_id", "of"),
            col("conv_id").eqNullSafe(col("of")),
        )
        return summary_df.union(joined_df.select(*summary_df.columns))


def format_records(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
    piece_records: int = MAX_RECORDS_PER_CHUNK,
) -> FormattedChats:
    """Normalize and format ``records_df`` (conv_id, position, record) in pieces of at most ``piece_records`` records.

    The piece size only affects piece boundaries, not a conversation's text. A single record is never split,
    regardless of its size. Nulls, ties, duplicates, unknown layouts and empty input are handled as in
    :func:`~loadbay.llm.chat_format.format_conversations`. Extra columns are ignored.
    """
    if piece_records < 1:
        raise ValueError("a piece needs room for one record at least")
    # The hash is a non-null join key. A collision only routes a short conversation through the long path.
    keyed_df = records_df.select(
        "conv_id", "position", "record", xxhash64("conv_id").alias("key")
    )
    hot_keys = stage(
        keyed_df.groupBy("key").count().where(col("count") > piece_records)
    )
    if not hot_keys.count:
        return FormattedChats(
            format_conversations(normalize_turns(keyed_df, layouts), template),
            None,
            template,
        )

    counted_df = lookup_join(keyed_df, hot_keys, ["key"], "left")
    short_df = normalize_turns(counted_df.where(isnull("count")), layouts)
    # Materialized row ids break ties between duplicates, so a range partition boundary can fall among them.
    long_df = normalize_turns(counted_df.where(isnotnull("count")), layouts)
    with_ids_df = store(
        long_df.select(
            "conv_id", "position", "turns", monotonically_increasing_id().alias("row")
        )
    )
    numbered_df = number_rows(
        with_ids_df,
        ["conv_id", col("position").cast("long").asc_nulls_last(), "turns", "row"],
        "no",
    )
    reindexed_df = numbered_df.select(
        "conv_id", (col("no") - 1).alias("position"), "turns"
    )
    pieces_df = format_conversations(reindexed_df, template, piece_records)
    return FormattedChats(format_conversations(short_df, template), pieces_df, template)
