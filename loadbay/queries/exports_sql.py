"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.exports`, plus their shared CTEs."""

from loadbay.queries.values_sql import parse_sql, is_valid_sql

# Shared CTEs. `headers` has one row per listed file, `body` has the data lines split into raw and
# cleaned fields, and `well_formed` keeps the lines with a valid header and a matching field count.
EXPORTS = r"""
WITH preambles AS (
    SELECT file_id,
           count(*) FILTER (line_no <= 5) AS preamble_lines,
           count(*) FILTER (line_no > 5) AS body_lines,
           list_transform(string_split(max(line) FILTER (line_no = 2), ','), lambda x: lower(trim(x, ' '))) AS names,
           list_transform(string_split(max(line) FILTER (line_no = 3), ','), lambda x: lower(trim(x, ' '))) AS types
    FROM export_lines GROUP BY file_id
), translated AS (
    SELECT f.*, names, types, len(names)::INTEGER AS width, preamble_lines,
           coalesce(body_lines, 0) AS body_lines,
           regexp_replace(string_split(path, '/')[-1], '\.csv$', '') AS source_table,
           list_transform(types, lambda t: CASE
               WHEN t IN ('string', 'varchar', 'text') THEN 'string'
               WHEN t IN ('integer', 'int') THEN 'int'
               WHEN t IN ('float', 'double') THEN 'double'
               WHEN t IN ('numeric', 'decimal') THEN 'decimal(38,18)'
               WHEN t = 'timestamp' THEN 'timestamp_ntz'
               WHEN t IN ('bigint', 'boolean', 'date') THEN t END) AS spark_types
    FROM export_files f LEFT JOIN preambles USING (file_id)
), headers AS (
    SELECT *, CASE WHEN coalesce(preamble_lines, 0) < 5 THEN 'too_short'
                   WHEN len(names) <> len(types) THEN 'count_mismatch'
                   WHEN list_contains(names, '') THEN 'empty_name'
                   WHEN list_unique(names) < len(names) THEN 'repeated_name'
                   WHEN list_count(spark_types) < len(types) THEN 'unknown_type' END AS problem
    FROM translated
), sound AS (
    FROM headers WHERE problem IS NULL
), versions AS (
    SELECT *, lag(file_id) OVER (PARTITION BY source_table ORDER BY modified_at, path) AS previous_file_id
    FROM sound
), widest AS (
    FROM sound ORDER BY width DESC, names DESC, path DESC LIMIT 1
), body AS (
    SELECT h.*, line_no, line, string_split(line, ',') AS raw_fields,
           list_transform(string_split(replace(line, '\', ''), ','), lambda x: nullif(x, 'None')) AS fields
    FROM export_lines JOIN headers h USING (file_id) WHERE line_no > 5
), well_formed AS (
    FROM body WHERE problem IS NULL AND len(fields) = width
), cells AS (
    SELECT file_id, line_no, modified_at, generate_subscripts(fields, 1) - 1 AS col_no,
           unnest(names) AS column_name, unnest(spark_types) AS spark_type,
           unnest(fields) AS value, unnest(raw_fields) AS raw_text
    FROM well_formed
)"""


def build_validation_cte(lines_sql: str) -> str:
    """Build the ``checked`` CTE, which adds a rejection ``reason`` (NULL if valid) to each line.

    ``lines_sql`` selects the lines to validate, along with their ``target_names`` and ``target_types``.
    """
    return f""", faults AS (
    SELECT *, list_position(list_transform(fields, lambda x, i: {is_valid_sql("x", "target_types[i]")}), false) AS bad_at
    FROM ({lines_sql})
), checked AS (
    SELECT *, CASE WHEN problem IS NOT NULL THEN 'bad_header'
                   WHEN len(fields) <> width THEN 'field_count'
                   WHEN width > len(target_types) THEN 'too_wide'
                   WHEN bad_at IS NOT NULL THEN 'bad_value' END AS reason
    FROM faults
)"""


def field(name: str) -> str:
    """Return SQL that looks up a line's cleaned field by its column ``name`` in the file's header."""
    return f"fields[list_position(names, '{name}')]"


VALIDATED_BY_WIDEST = EXPORTS + build_validation_cte(
    "SELECT *, (SELECT names FROM widest) AS target_names, "
    "(SELECT spark_types FROM widest) AS target_types FROM body"
)

FILE_HEADERS = f"""{EXPORTS}
SELECT file_id, names AS column_names, types AS column_types, width, problem, body_lines FROM headers
"""

DISTINCT_DDL = f"""{EXPORTS}
SELECT array_to_string(list_transform(names, lambda n, i:
           '"' || replace(n, '"', '""') || '" '
           || CASE types[i] WHEN 'string' THEN 'VARCHAR' ELSE upper(types[i]) END || ' NULL'), ', ') AS ddl,
       width, count(*) AS file_count, min(path) AS first_path
FROM sound GROUP BY ALL
"""

RUN_SCHEMAS = f"""{EXPORTS}
SELECT r.*, w.file_id AS widest_file_id, w.names AS widest_names,
       f.file_id AS first_file_id, f.names AS first_names,
       w.names = f.names AND w.spark_types = f.spark_types AS rules_agree
FROM (SELECT run_id, count(*) AS file_count, count(*) FILTER (problem IS NULL) AS sound_count
      FROM headers GROUP BY run_id) r
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM sound ORDER BY width DESC, names DESC, path DESC) w
       ON w.run_id = r.run_id
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM sound ORDER BY path) f ON f.run_id = r.run_id
"""

WIDTH_DRIFT = f"""{EXPORTS}
SELECT s.file_id, s.width, w.width - s.width AS padded_columns,
       list_filter(s.names, lambda n, i: n <> w.names[i]) AS misplaced,
       s.names = w.names[1:s.width] AS is_prefix,
       len(list_filter(s.spark_types, lambda t, i: t <> w.spark_types[i]))::INTEGER AS retyped_count
FROM sound s, widest w
"""

TYPE_CONFLICTS = f"""{EXPORTS}
SELECT column_name, spark_type, count(*) AS file_count, count(DISTINCT source_table) AS source_tables,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, spark_type) = 1 AS is_majority
FROM (SELECT source_table, unnest(names) AS column_name, unnest(spark_types) AS spark_type FROM sound)
GROUP BY column_name, spark_type
QUALIFY count(*) OVER (PARTITION BY column_name) > 1
"""

SCHEMA_CHANGES = f"""{EXPORTS}
SELECT v.file_id, v.source_table, v.previous_file_id,
       list_sort(list_filter(v.names, lambda n: NOT list_contains(p.names, n))) AS added,
       list_sort(list_filter(p.names, lambda n: NOT list_contains(v.names, n))) AS removed,
       list_sort(list_filter(v.names, lambda n, i:
           v.spark_types[i] <> p.spark_types[list_position(p.names, n)])) AS retyped,
       list_filter(v.names, lambda n: list_contains(p.names, n))
           <> list_filter(p.names, lambda n: list_contains(v.names, n)) AS reordered
FROM versions v JOIN sound p ON p.file_id = v.previous_file_id
WHERE v.names <> p.names OR v.spark_types <> p.spark_types
"""

SNAPSHOT_DIFF = f"""{EXPORTS}, texts AS (
    SELECT file_id, line, count(*) AS n FROM body GROUP BY ALL
), kept AS (
    SELECT v.file_id, sum(least(a.n, b.n))::BIGINT AS n
    FROM versions v JOIN texts a USING (file_id)
    JOIN texts b ON b.file_id = v.previous_file_id AND b.line = a.line GROUP BY ALL
)
SELECT v.file_id, v.previous_file_id, coalesce(k.n, 0) AS kept_lines,
       v.body_lines - kept_lines AS added_lines, coalesce(p.body_lines, 0) - kept_lines AS removed_lines
FROM versions v LEFT JOIN kept k USING (file_id) LEFT JOIN sound p ON p.file_id = v.previous_file_id
"""

QUANTITY_PERIODS = f"""{EXPORTS}, dated AS (
    SELECT file_id, row_number() OVER w AS version, lead(modified_at) OVER w AS next_at
    FROM sound WHERE list_has_all(names, ['model', 'partnumber', 'qty'])
    WINDOW w AS (PARTITION BY source_table ORDER BY modified_at, path)
), held AS (
    SELECT source_table, file_id, version, modified_at, next_at, {field("model")} AS model,
           {field("partnumber")} AS partnumber, {parse_sql(field("qty"), "bigint")} AS qty
    FROM well_formed JOIN dated USING (file_id)
    WHERE model IS NOT NULL AND partnumber IS NOT NULL AND (qty IS NOT NULL OR {field("qty")} IS NULL)
    QUALIFY row_number() OVER (PARTITION BY file_id, model, partnumber ORDER BY line_no DESC) = 1
)
SELECT source_table, model, partnumber, first(file_id ORDER BY version) AS first_file_id, qty,
       min(modified_at) AS valid_from, last(next_at ORDER BY version) AS valid_to, count(*) AS version_count
FROM (SELECT *, version - row_number() OVER same_qty AS stretch FROM held
      WINDOW same_qty AS (PARTITION BY source_table, model, partnumber, qty ORDER BY version))
GROUP BY source_table, model, partnumber, qty, stretch
"""

REPLACE_IMPACT = f"""{EXPORTS}, sides AS (
    SELECT model, attrgroup, partnumber, false AS is_new FROM attr_stage
    UNION ALL
    SELECT {field("model")}, {field("attrgroup")}, {field("partnumber")}, true FROM well_formed
    WHERE file_id IN (SELECT DISTINCT ON (source_table) file_id FROM sound ORDER BY modified_at DESC, path DESC)
)
SELECT *, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped' ELSE 'recounted' END AS effect
FROM (SELECT model, attrgroup, partnumber, count(*) FILTER (NOT is_new) AS old_rows,
             count(*) FILTER (is_new) AS new_rows FROM sides GROUP BY ALL)
WHERE old_rows <> new_rows
"""

COLUMN_PROFILES = f"""{EXPORTS}
SELECT file_id, column_name, count(line_no) AS row_count, count(line_no) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (NOT {is_valid_sql("value", "spark_type")}) AS invalid_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM (SELECT file_id, unnest(names) AS column_name FROM sound) LEFT JOIN cells USING (file_id, column_name)
GROUP BY ALL
"""

BACKSLASH_DIFFERENCES = rf"""{EXPORTS}
SELECT * EXCLUDE (spark_type), {is_valid_sql("stripped", "spark_type")} AS stripped_valid,
       {is_valid_sql("underscored", "spark_type")} AS underscored_valid
FROM (SELECT file_id, line_no, column_name, raw_text, value AS stripped,
             replace(raw_text, '\', '_') AS underscored, spark_type
      FROM cells WHERE contains(raw_text, '\'))
"""
