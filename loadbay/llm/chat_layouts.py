"""Normalize chat records of mixed layouts into turns, detecting each layout by schema fingerprint.

A record is a JSON object. Its nested field paths, such as ``messages[].role``, are hashed,
and the hash selects a :class:`Layout` that declares which fields hold the roles and texts.
All logic runs as per-record column expressions, so there is no shuffle and no skew.
"""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    from_json,
    lit,
    ltrim,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from loadbay.llm.columns import let
from loadbay.plans.evaluation import evaluate_once

FieldPaths = frozenset[str]

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"
_TEXT_SEPARATOR = "\n\n"

# By default, the JSON parser rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}


@dataclass(frozen=True)
class Turn:
    """Extracts one turn, with either a fixed ``role`` or a role read from the path ``role_at``.

    The text is the values at the ``texts`` paths joined by blank lines; a record must have at least one
    of these paths. Paths are dot-separated field names, where a ``[]`` suffix selects every array element.
    If all texts are missing or null, an ``optional`` turn is omitted and a required turn has empty text.
    """

    texts: tuple[str, ...]
    role: str | None = None
    role_at: str | None = None
    optional: bool = False

    def shapes(self) -> list[FieldPaths]:
        subsets = chain.from_iterable(
            combinations(self.texts, size + 1) for size in range(len(self.texts))
        )
        return [
            FieldPaths(filter(None, (*texts, self.role_at))) for texts in subsets
        ] + [FieldPaths()] * self.optional

    def turns(self, node: Column) -> Column:
        def build_turn(texts: Column) -> Column:
            role = (
                concat_ws("", _extract_scalars(node, self.role_at))
                if self.role_at
                else lit(self.role)
            )
            text = concat_ws(_TEXT_SEPARATOR, array_remove(texts, ""))
            turn_array = array(struct(role.alias("role"), text.alias("text")))
            return (
                F.slice(turn_array, 1, F.size(texts)) if self.optional else turn_array
            )

        return let(
            concat(*(_extract_scalars(node, path) for path in self.texts)), build_turn
        )


@dataclass(frozen=True)
class ForEach:
    """Extracts turns by applying ``steps`` to each element of the array at ``path``."""

    path: str
    steps: tuple["Turn | Each", ...]
    optional: bool = False

    def shapes(self) -> list[FieldPaths]:
        nested = [
            FieldPaths(f"{self.path}[].{path}" for path in shape)
            for shape in _enumerate_path_sets(self.steps)
        ]
        return nested + [FieldPaths()] * self.optional

    def turns(self, node: Column) -> Column:
        return flatten(
            transform(
                _extract_elements(node, self.path),
                lambda element: _extract_turns(self.steps, element),
            )
        )


@dataclass(frozen=True)
class Layout:
    """A chat record layout. ``roles`` maps its role names to canonical ones; unmapped roles are unchanged."""

    name: str
    steps: tuple[Turn | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def normalize_role(turn: Column) -> Column:
            return turn.withField(
                "role", coalesce(_map_lookup(self.roles, turn["role"]), turn["role"])
            )

        turns = _extract_turns(self.steps, record)
        return transform(turns, normalize_role) if self.roles else turns


def _optional_turn(role: str, *text_paths: str) -> Turn:
    return Turn(text_paths, role, optional=True)


_SYSTEM_TURN = _optional_turn("system", "system")

# Common layouts of public chat and instruction datasets.
LAYOUTS = (
    Layout("single_turn", (Turn(("text", "content"), role_at="role"),)),
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            ForEach("messages", (Turn(("content", "content[].text"), role_at="role"),)),
        ),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, ForEach("conversations", (Turn(("value",), role_at="from"),))),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        (ForEach("contents", (Turn(("parts[].text",), role_at="role"),)),),
        {"model": "assistant"},
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_TURN,
            ForEach(
                "history",
                (Turn(("prompt",), "user"), Turn(("response",), "assistant")),
                optional=True,
            ),
            _optional_turn("user", "prompt"),
            _optional_turn("assistant", "completion", "response"),
        ),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            _optional_turn("user", "instruction", "input", "context"),
            _optional_turn("assistant", "output", "response"),
        ),
    ),
)


def table_to_records(df: DataFrame, position_col: str) -> DataFrame:
    """Serialize each row to a JSON record of all columns, nested or not, except ``conv_id`` and ``position_col``."""
    fields = struct("*").dropFields("conv_id", position_col)
    record = to_json(fields, {"ignoreNullFields": "false"})
    return df.select(
        "conv_id", col(position_col).alias("position"), record.alias("record")
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` (role, text) for each ``record``.

    A conversation may be a single record or several ordered by ``position``. The fingerprint ignores key
    order, values and fields that no layout declares. If layouts share a fingerprint, the first takes
    precedence. A null role becomes an empty string. Layout and turns are null for a record that is null,
    is not a JSON object, matches no layout or exceeds Spark's 128 MB variant limit; use
    :func:`build_layout_report` to find these. Each record is converted whole and independently, so
    duplicates are kept and empty input yields no rows.
    """
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        turns = when(col("layout") == layout.name, layout.turns(col("tree"))).otherwise(
            turns
        )
    normalized_df = evaluate_once(_detect_layouts(records_df, layouts), "turns", turns)
    return normalized_df.select("conv_id", "position", "fingerprint", "layout", "turns")


def build_layout_report(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Report the fingerprint, layout, record count and an example id for each distinct set of field ``paths``."""
    grouped = _detect_layouts(records_df, layouts).groupBy(
        "paths", "fingerprint", "layout"
    )
    return grouped.agg(
        count("*").alias("records"), F.min("conv_id").alias("example_conv_id")
    )


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def field_paths(variant: Column, max_depth: int) -> Column:
    """Return the sorted, distinct paths of a variant's scalars nested at most ``max_depth`` fields and arrays deep."""

    def expand_node(node: Column) -> Column:
        def build_child(suffix: Column, value: Column) -> Column:
            return struct(
                concat(node["path"], suffix).alias("path"), value.alias("value")
            )

        fields, elements = (
            node["value"].try_cast(dtype)
            for dtype in ("map<string,variant>", "array<variant>")
        )
        return coalesce(
            transform(
                map_entries(fields),
                lambda f: build_child(concat(lit("."), f["key"]), f["value"]),
            ),
            transform(elements, lambda element: build_child(lit("[]"), element)),
            array(build_child(lit(""), lit(None).cast("variant"))),
        )

    # Scalars are carried to the next level as nodes with a null value.
    nodes = array(struct(lit("").alias("path"), variant.alias("value")))
    for _ in range(max_depth + 1):
        nodes = flatten(transform(nodes, expand_node))
    scalar_paths = F.filter(
        nodes, lambda node: node["value"].isNull() & (node["path"] != "")
    )["path"]
    return sort_array(
        transform(array_distinct(scalar_paths), lambda path: ltrim(path, lit(".")))
    )


def _detect_layouts(records_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    shapes = [
        (shape, layout.name)
        for layout in layouts
        for shape in _enumerate_path_sets(layout.steps)
        if shape
    ]
    layout_by_fingerprint = {
        fingerprint(shape): name for shape, name in reversed(shapes)
    }
    known_paths = sorted({path for shape, _ in shapes for path in shape})
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    variant = from_json("record", "variant", _JSON_OPTIONS)
    parsed_df = evaluate_once(
        records_df.select("conv_id", "position", "record"), "tree", variant
    )
    paths_df = evaluate_once(
        parsed_df.drop("record"), "paths", field_paths(col("tree"), max_depth)
    )
    digest = sha2(
        concat_ws(",", F.filter("paths", lambda path: path.isin(known_paths))), 256
    )
    fingerprinted_df = evaluate_once(paths_df, "fingerprint", digest)
    return evaluate_once(
        fingerprinted_df,
        "layout",
        _map_lookup(layout_by_fingerprint, col("fingerprint")),
    )


def _enumerate_path_sets(steps: Sequence[Turn | ForEach]) -> list[FieldPaths]:
    """Return every set of field paths that a record matching ``steps`` can have."""
    return [
        FieldPaths().union(*combination)
        for combination in product(*(step.shapes() for step in steps))
    ]


def _extract_turns(steps: Sequence[Turn | ForEach], node: Column) -> Column:
    return concat(*(step.turns(node) for step in steps))


def _extract_elements(node: Column, path: str) -> Column:
    return coalesce(try_variant_get(node, f"$.{path}", "array<variant>"), array())


def _extract_scalars(node: Column, path: str) -> Column:
    """Return the values at ``path`` as strings, skipping nulls and arrays."""
    array_path, _, rest = path.partition("[].")
    if rest:
        return flatten(
            transform(
                _extract_elements(node, array_path),
                lambda element: _extract_scalars(element, rest),
            )
        )
    is_array = try_variant_get(node, f"$.{path}", "array<variant>").isNotNull()
    return array_compact(
        array(when(~is_array, try_variant_get(node, f"$.{path}", "string")))
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(dict(mapping))), "map<string,string>"), key
    )
