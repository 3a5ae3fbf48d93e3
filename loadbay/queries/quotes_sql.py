"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.quotes`. DuckDB lists are 1-indexed.

DuckDB lacks full Unicode uppercasing, so queries that depend on it have no equivalent here.
"""


def _one_based_index_sql(column: str) -> str:
    return f"CASE WHEN pos >= 0 THEN pos::INTEGER + 1 WHEN pos >= -len({column}) THEN len({column}) + pos + 1 END"


def _slice_bound_sql(bound: str, default: str) -> str:
    return f"CASE WHEN {bound} IS NULL THEN {default} WHEN {bound} < 0 THEN {bound} + len(tags) ELSE {bound} END"


_IN_RANGE = "coalesce(pos BETWEEN -len(tags) AND len(tags) - 1, false)"
_TITLE_CHARS = "regexp_extract_all(title, '(?s).')"

BUILT_LISTS = """
SELECT list_id, [units::DOUBLE, unit_price] AS flat, [tags, extra_tags] AS nested,
       CASE WHEN prices IS NOT NULL THEN
           list_transform(tags[1:len(prices)], lambda t, i: {'tag': t, 'price': prices[i]}) END AS pairs
FROM quote_lists
"""

ITEMS_AT_POSITION = f"""
SELECT list_id, tags[{_one_based_index_sql("tags")}] AS tag_at, prices[{_one_based_index_sql("prices")}] AS price_at, {_IN_RANGE} AS tag_in_range
FROM quote_lists
"""

SLICES = f"""
SELECT list_id, list_filter(tags, lambda t, i: i > start AND i <= stop) AS sliced,
       list_filter(tags, lambda t, i: i <= stop) AS before_hi, list_filter(tags, lambda t, i: i > start) AS from_lo
FROM (SELECT *, {_slice_bound_sql("lo", "0")} AS start, {_slice_bound_sql("hi", "len(tags)")} AS stop FROM quote_lists)
"""

COMBINED_TAGS = """
SELECT list_id,
       CASE WHEN tags IS NOT NULL AND extra_tags IS NOT NULL THEN list_concat(tags, extra_tags) END AS combined,
       len(combined)::INTEGER AS combined_length
FROM quote_lists
"""

REMAINING_TAGS = f"""
SELECT list_id, list_filter(tags, lambda t, i: i IS DISTINCT FROM {_one_based_index_sql("tags")}) AS remaining,
       {_IN_RANGE} AS removed
FROM quote_lists
"""

TAG_SETS = """
SELECT list_id, CASE WHEN list_count(tags) < len(tags) THEN list_append(list_sort(list_distinct(tags)), NULL)
                     ELSE list_sort(list_distinct(tags)) END AS tag_set, len(tag_set)::INTEGER AS set_size
FROM quote_lists
"""

MAXIMA_AND_LENGTHS = """
SELECT list_id, list_max(prices) AS max_price, len(prices)::INTEGER AS price_count,
       list_max(tags) AS max_tag, len(tags)::INTEGER AS tag_count
FROM quote_lists
"""

SEARCHED_TAG_POSITIONS = """
SELECT list_id, CASE WHEN wanted IS NOT NULL THEN list_position(tags, wanted) - 1 END AS found_at FROM quote_lists
"""

COLLECTION_ELEMENTS = f"""
SELECT list_id, source, (generate_subscripts(items, 1) - 1)::INTEGER AS element_no, NULL AS item_key,
       unnest(items) AS item_value
FROM (SELECT list_id, 'list' AS source, tags AS items FROM quote_lists
      UNION ALL SELECT list_id, 'string', {_TITLE_CHARS} FROM quote_lists
      UNION ALL SELECT list_id, 'range', range(lo, hi)::VARCHAR[] FROM quote_lists)
UNION ALL
SELECT list_id, 'dict', (row_number() OVER (PARTITION BY list_id ORDER BY min(place)) - 1)::INTEGER,
       choice.name, last(choice.setting ORDER BY place)
FROM (SELECT list_id, generate_subscripts(choices, 1) AS place, unnest(choices) AS choice FROM quote_lists)
WHERE choice.name IS NOT NULL GROUP BY list_id, choice.name
"""

PRICES_WITH_TAX = """
SELECT list_id, list_transform(prices, lambda p: p * (1 + 0.08::DOUBLE)) AS with_tax FROM quote_lists
"""

VOWELS_AND_OTHER_TAGS = """
SELECT list_id, regexp_extract_all(title, '[aeiou]') AS vowels,
       list_filter(tags, lambda t: t IS NOT NULL AND t IS DISTINCT FROM wanted) AS other_tags
FROM quote_lists
"""

GRID_SQUARES = """
SELECT list_id,
       map_from_entries(list_transform(list_distinct(flatten(grid)), lambda n: (n, n::BIGINT * n))) AS squares
FROM quote_lists
"""
