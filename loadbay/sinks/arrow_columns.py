"""Convert strings already validated by Spark to typed Arrow columns, for the tasks that write table sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.functions.export_format import NULL_TOKEN

_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def from_cells(rows: pa.ListArray, spark_types: Sequence[str]) -> list[pa.Array]:
    """Build typed columns from rows that hold one canonical string or null per column."""
    cells = rows.flatten()
    num_columns = len(spark_types)
    return [
        cells.take(np.arange(i, len(cells), num_columns)).cast(
            _to_arrow_type(spark_type)
        )
        for i, spark_type in enumerate(spark_types)
    ]


def from_lines(lines: pa.Array, spark_types: Sequence[str]) -> list[pa.Array]:
    """Build typed columns from cleaned, validated export body lines, padding any missing trailing fields."""
    split_lines = pc.split_pattern(lines, ",")
    offsets = split_lines.offsets.to_numpy()
    columns = []
    for i, spark_type in enumerate(spark_types):
        fields = split_lines.values.take(
            pa.array(offsets[:-1] + i, mask=offsets[:-1] + i >= offsets[1:])
        )
        if spark_type == "string":
            fields = fields.fill_null("")
        columns.append(
            _parse_strings(
                pc.if_else(pc.equal(fields, NULL_TOKEN), None, fields),
                _to_arrow_type(spark_type),
            )
        )
    return columns


def _parse_strings(strings: pa.Array, arrow_type: pa.DataType) -> pa.Array:
    if arrow_type == pa.string():
        return strings
    strings = pc.ascii_trim(strings, " +")
    if not pa.types.is_decimal(arrow_type):
        return strings.cast(arrow_type)
    # Spark rounds digits beyond the scale half up, but Arrow rejects them. One extra digit is enough to round.
    truncated = pc.replace_substring_regex(
        strings, rf"(\.[0-9]{{{arrow_type.scale + 1}}})[0-9]+", r"\1"
    )
    widened = truncated.cast(
        pa.decimal256(arrow_type.precision + 2, arrow_type.scale + 1)
    )
    return pc.round(widened, arrow_type.scale, "half_towards_infinity").cast(arrow_type)


def _to_arrow_type(spark_type: str) -> pa.DataType:
    if spark_type.startswith("decimal("):
        return pa.decimal128(
            *map(int, spark_type.removeprefix("decimal(")[:-1].split(","))
        )
    return pa.type_for_alias(_ARROW_TYPES.get(spark_type, spark_type))
