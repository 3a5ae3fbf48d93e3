import random

import pytest

from loadbay.operators import graphs, lookups
from loadbay.operators.lookups import Page
from tests.build import frame
from tests.compare import assert_same_rows


@pytest.mark.parametrize("sampled", [2, 200])
def test_pages_match_slices_of_sorted_table(spark, monkeypatch, no_broadcasts, sampled):
    monkeypatch.setattr(lookups, "_SAMPLED_ROWS", sampled)
    df = spark.range(1000).selectExpr("CASE WHEN id % 3 > 0 THEN id % 50 END AS n")
    sorted_values = [None] * 334 + sorted(n % 50 for n in range(1000) if n % 3)
    for pages in (
        [Page(5), Page(5, 0), Page(10, 330), Page(0)],
        [Page(50, 400)],
        [Page(50, 980), Page(5, 2000)],
    ):
        expected = [
            {"page_offset": page.offset, "row_no": index + 1, "n": sorted_values[index]}
            for page in pages
            for index in range(1000)[page.skipped : page.skipped + page.limit]
        ]
        assert_same_rows(lookups.fetch_pages(df, ["n"], pages), expected)
    with pytest.raises(ValueError):
        lookups.fetch_pages(df, ["n"], [Page(5, -2)])


def test_resolves_long_chains_and_leaves_cycles_unresolved(spark):
    chain_edges = [(n, n + 1) for n in range(700)]
    cycle_edges = [(1000 + n, 1000 + (n + 1) % 64) for n in range(64)] + [
        (2000, 1000),
        (2001, 2001),
    ]
    actual = graphs.resolve_links(
        frame(spark, chain_edges + cycle_edges, "node int, target int")
    ).rows.collect()
    assert {row.node: (row.target, row.hops) for row in actual if row.ended} == {
        n: (700, 700 - n) for n in range(700)
    }
    assert {row.node for row in actual if not row.ended} == {
        node for node, _ in cycle_edges
    }


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(6).sample(range(1, 201), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (1000, n) for n in range(900, 950)
    ]
    components = dict(
        graphs.find_connected_components(
            frame(spark, edges, "high int, low int")
        ).collect()
    )
    assert components == {
        **dict.fromkeys(range(2, 201), 1),
        **dict.fromkeys([*range(901, 950), 1000], 900),
    }
