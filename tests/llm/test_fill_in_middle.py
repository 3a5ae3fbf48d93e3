import hashlib
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm import fill_in_middle, queries, queries_sql
from loadbay.llm.fill_in_middle import FimConfig, apply_fim, restore_text
from tests.llm.corpus import (
    assert_matches_sql,
    edge_case_rows,
    row_multiset,
    very_long_text,
)

COLUMNS = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored")


def reference_fill_in_middle(doc_id, text, config):
    text = text or ""
    units = re.findall(rf"(?s).*?{re.escape(config.unit_end)}|.+", text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, fim_draw, order_draw = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or fim_draw % 100 >= config.percent
        or any(marker in text for marker in config.markers)
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context_parts = [config.prefix_marker + prefix, config.suffix_marker + suffix]
    form = "spm" if order_draw % 100 < config.suffix_first_percent else "psm"
    output = (
        "".join(context_parts[:: -1 if form == "spm" else 1])
        + config.middle_marker
        + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def assert_matches_reference(docs, rows, config=FimConfig()):
    restored = restore_text(col("output"), col("form"), config)
    actual = row_multiset(
        apply_fim(docs, config).withColumn("restored", restored), *COLUMNS
    )
    assert actual == Counter(reference_fill_in_middle(*row, config) for row in rows)


def test_edge_case_rows_and_column_name_collisions(awkward_docs):
    colliding_columns = {name: lit("mine") for name in ("n", "form", "output", "order")}
    assert_matches_reference(
        awkward_docs.withColumns(colliding_columns), edge_case_rows()
    )


@pytest.mark.parametrize(
    "settings",
    [
        FimConfig(),
        FimConfig(3, 60, 20, "\n\n"),
        FimConfig(unit_end="é", prefix_marker="<|pre|>", middle_marker="§"),
    ],
    ids=["lines", "paragraphs", "own markers"],
)
def test_short_text_combinations_match_reference_in_small_batches(
    documents, monkeypatch, settings
):
    monkeypatch.setattr(fill_in_middle, "_SLICE_BYTES", 5000)
    fragments = ["", "\n", "é", "🙂\r\n", "<", "S>", "<M>"]
    rows = list(enumerate(map("".join, product(fragments, repeat=4))))
    assert_matches_reference(documents(rows), rows, settings)


def test_very_long_text_matches_reference(documents):
    rows = [(1, very_long_text()), (2, very_long_text().replace("\n", " "))]
    assert_matches_reference(documents(rows), rows)


@pytest.mark.parametrize("marker", ["", "<S>", "<S>x", "##", ">P<"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        FimConfig(prefix_marker=marker)


def test_empty_table(documents):
    assert apply_fim(documents([])).count() == 0


def test_query_matches_sql_without_shuffle(spark, sample_dir):
    result = queries.infilling_examples(spark, sample_dir)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result, queries_sql.INFILLING_EXAMPLES, sample_dir)
