"""DuckDB SQL reference queries for :mod:`loadbay.queries.attributes`."""

from itertools import product

from loadbay.queries.values_sql import ATTRIBUTE_TYPES

_KEY_COLUMNS = ("model", "attrgroup", "partnumber")


def _lookup_matches_sql(used: tuple[bool, ...]) -> str:
    """Build the query for lookups that set exactly the key columns flagged in ``used``, joining on those."""
    where_clause = " AND ".join(
        f"(l.{name} IS NOT NULL) = {is_used}"
        for name, is_used in zip(_KEY_COLUMNS, used)
    )
    join_condition = " AND ".join(
        f"l.{name} = s.{name}" for name, is_used in zip(_KEY_COLUMNS, used) if is_used
    )
    return f"""
SELECT lookup_id, count(s.present) AS match_count, sum(qty)::BIGINT AS total_qty, min(unitprice) AS min_price
FROM attr_lookups l LEFT JOIN (SELECT *, 1 AS present FROM attr_stage) s ON {join_condition or "true"}
WHERE {where_clause} GROUP BY lookup_id"""


def _column_profile_sql(name: str, spark_type: str) -> str:
    string_stats = (
        f"count(*) FILTER ({name} = ''), max(length({name}))"
        if spark_type == "string"
        else "NULL, NULL"
    )
    return f"SELECT '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}), {string_stats} FROM attr_stage"


LOOKUP_MATCHES = " UNION ALL ".join(
    map(_lookup_matches_sql, product((True, False), repeat=len(_KEY_COLUMNS)))
)

SAMPLE_PAGES = """
SELECT page_offset, row_no, model, attrgroup, partnumber, qty
FROM (SELECT *, row_number() OVER (ORDER BY model NULLS FIRST, attrgroup NULLS FIRST,
                                            partnumber NULLS FIRST, qty NULLS FIRST) AS row_no FROM attr_stage)
JOIN (VALUES (-1, 1, 100), (500, 501, 600), (50000, 50001, 51000)) pages(page_offset, first_row, last_row)
  ON row_no BETWEEN first_row AND last_row
"""

DUPLICATE_KEYS = f"""
SELECT model, attrgroup, partnumber, count(*) AS row_count, count(DISTINCT s) AS variant_count,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT [{n}]) > 1 THEN '{n}' END" for n in ATTRIBUTE_TYPES)}],
                   lambda n: n IS NOT NULL) AS differing
FROM attr_stage s WHERE model IS NOT NULL AND attrgroup IS NOT NULL AND partnumber IS NOT NULL
GROUP BY model, attrgroup, partnumber HAVING count(*) > 1
"""

COLUMN_PROFILE = f"""
SELECT column_name, row_count, null_count, empty_count, distinct_count, max_length::INTEGER AS max_length
FROM ({" UNION ALL ".join(_column_profile_sql(*column) for column in ATTRIBUTE_TYPES.items())})
     p(column_name, row_count, null_count, distinct_count, empty_count, max_length)
"""

MODEL_COMPONENTS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT model, nullif(partnumber, '') AS partnumber FROM attr_stage WHERE model <> ''
), links AS (
    SELECT DISTINCT a.model, b.model AS other FROM holdings a JOIN holdings b USING (partnumber)
), reach(model, other) AS (
    SELECT model, model FROM holdings
    UNION SELECT r.model, l.other FROM reach r JOIN links l ON l.model = r.other
), members AS (
    SELECT model, min(other) AS component FROM reach GROUP BY model
)
FROM members JOIN (SELECT component, count(DISTINCT model) AS model_count, count(DISTINCT partnumber) AS part_count
                   FROM members JOIN holdings USING (model) GROUP BY component) USING (component)
"""

REPLACEMENT_CHAINS = """
WITH RECURSIVE successors AS (
    SELECT DISTINCT ON (partnumber) partnumber, replacedby AS successor FROM attr_stage
    WHERE partnumber <> '' AND replacedby <> '' ORDER BY updatedat DESC NULLS LAST, replacedby DESC
), ending(partnumber, final_part, hops) AS (
    SELECT partnumber, successor, 1::BIGINT FROM successors
    WHERE successor NOT IN (SELECT partnumber FROM successors)
    UNION ALL SELECT s.partnumber, final_part, hops + 1 FROM successors s JOIN ending e ON e.partnumber = s.successor
)
SELECT partnumber, successor, final_part, hops, hops IS NULL AS endless
FROM successors LEFT JOIN ending USING (partnumber)
"""
