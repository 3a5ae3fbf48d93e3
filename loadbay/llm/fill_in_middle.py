"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move the middle of a text to its end.

Each row is split independently, at positions determined only by its id and the seed, so no shuffle is
needed and task retries are deterministic. Batches are processed with vectorized Arrow compute functions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from loadbay.llm.batches import slice_batches
from loadbay.llm.columns import text_or_empty
from loadbay.llm.markers import validate_markers

_ADDED_COLUMNS_SCHEMA = (
    "n long, form string, prefix_chars long, middle_chars long, output string"
)
_RANDOM_DRAWS = ("first_cut", "second_cut", "chance", "order")
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class FimConfig:
    """Settings for the FIM transform.

    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use suffix-first order.
    Texts are split on unit boundaries. Each unit includes its ``unit_end`` delimiter; the default unit is a line.
    """

    seed: int = 0
    percent: int = 100
    suffix_first_percent: int = 50
    unit_end: str = "\n"
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        validate_markers(self.markers)
        if not self.unit_end:
            raise ValueError("unit_end must not be empty")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM and return each row's ``doc_id``, unit count ``n``, ``form`` and training ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` or ``plain``. Any of the three spans may be
    empty; ``prefix_chars`` and ``middle_chars`` are lengths in code points. Plain texts are unchanged
    and both lengths are null. Empty and null texts are plain and produce an empty output. Texts that
    contain a marker are also plain, so :func:`restore_text` can always invert the transform.

    Rows with the same id get the same random draws (a null id is treated as an empty string), so
    duplicate rows produce duplicate outputs. A very long text is processed whole in its own batch.
    An empty input returns no rows.
    """

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _apply_fim_batch(part, config)
            for part in slice_batches(batches, "text", _SLICE_BYTES)
        )

    digest = sha2(
        concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    random_cols = (
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long").alias(name)
        for i, name in enumerate(_RANDOM_DRAWS)
    )
    input_df = docs.select("doc_id", text_or_empty().alias("text"), *random_cols)
    return input_df.mapInArrow(
        transform_partition,
        StructType(
            [input_df.schema["doc_id"], *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
        ),
    )


def restore_text(
    output: Column, form: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from a FIM output, using only the markers to locate its spans."""

    def extract_span(start_marker: str, end_marker: str | None = None) -> Column:
        return substring_index(
            substring_index(output, end_marker, 1) if end_marker else output,
            start_marker,
            -1,
        )

    prefix, suffix, middle = config.markers
    return (
        when(
            form == "psm",
            concat(
                extract_span(prefix, suffix),
                extract_span(middle),
                extract_span(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_span(prefix, middle),
                extract_span(middle),
                extract_span(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


def _apply_fim_batch(part: pa.RecordBatch, config: FimConfig) -> pa.RecordBatch:
    texts = part["text"].cast(pa.string())
    units, parent_indices, ordinals, unit_counts = _split_units(texts, config.unit_end)
    split_points = [
        _modulo(part[name], pc.add(unit_counts, 1))
        for name in ("first_cut", "second_cut")
    ]
    bounds = [
        pa.repeat(0, len(part)),
        pc.min_element_wise(*split_points),
        pc.max_element_wise(*split_points),
        unit_counts,
    ]

    def extract_span(start: pa.Array, end: pa.Array) -> pa.Array:
        in_span = pc.and_(
            pc.greater_equal(ordinals, start.take(parent_indices)),
            pc.less(ordinals, end.take(parent_indices)),
        )
        offsets = pa.concat_arrays(
            [pa.array([0]), pc.cumulative_sum(pc.subtract(end, start))]
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, units.filter(in_span)), ""
        )

    prefix, middle, suffix = map(extract_span, bounds, bounds[1:])
    not_sampled = pc.greater_equal(_modulo(part["chance"], 100), config.percent)
    is_plain = reduce(
        pc.or_,
        [
            not_sampled,
            pc.equal(unit_counts, 0),
            *(pc.match_substring(texts, m) for m in config.markers),
        ],
    )
    is_suffix_first = pc.less(_modulo(part["order"], 100), config.suffix_first_percent)
    fim_texts = pc.binary_join_element_wise(
        pc.if_else(is_suffix_first, config.suffix_marker, config.prefix_marker),
        pc.if_else(is_suffix_first, suffix, prefix),
        pc.if_else(is_suffix_first, config.prefix_marker, config.suffix_marker),
        pc.if_else(is_suffix_first, prefix, suffix),
        config.middle_marker,
        middle,
        "",
    )
    return pa.record_batch(
        {
            "doc_id": part["doc_id"],
            "n": unit_counts,
            "form": pc.if_else(
                is_plain, "plain", pc.if_else(is_suffix_first, "spm", "psm")
            ),
            "prefix_chars": pc.if_else(
                is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
            ),
            "middle_chars": pc.if_else(
                is_plain, None, pc.utf8_length(middle).cast(pa.int64())
            ),
            "output": pc.if_else(is_plain, texts, fim_texts),
        }
    )


def _split_units(
    texts: pa.Array, unit_end: str
) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Return all units with their delimiters, each unit's text index and ordinal, and the unit count per text.

    A trailing delimiter leaves an empty final element, whose ordinal is outside the text's unit count.
    """
    split_texts = pc.split_pattern(texts, unit_end)
    pieces = pc.list_flatten(split_texts)
    parent_indices = pc.list_parent_indices(split_texts)
    ordinals = pc.subtract(
        pa.arange(0, len(pieces)), split_texts.offsets.take(parent_indices)
    )
    delimiter_counts = pc.subtract(
        pc.list_value_length(split_texts).cast(pa.int64()), 1
    )
    units = pc.binary_join_element_wise(
        pieces,
        pc.if_else(
            pc.less(ordinals, delimiter_counts.take(parent_indices)), unit_end, ""
        ),
        "",
    )
    has_unterminated_unit = pc.not_equal(
        pieces.take(pc.subtract(split_texts.offsets[1:], 1)), ""
    )
    return (
        units,
        parent_indices,
        ordinals,
        pc.add(delimiter_counts, has_unterminated_unit.cast(pa.int64())),
    )


def _modulo(dividend: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(dividend, pc.multiply(pc.divide(dividend, divisor), divisor))
