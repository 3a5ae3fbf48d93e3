"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.converter`."""

from loadbay.queries.values_sql import parse_sql

FEED_TYPES = {
    "order_id": "bigint",
    "ordered_at": "timestamp_ntz",
    "ship_date": "date",
    "model": "string",
    "partnumber": "string",
    "qty": "int",
    "unit_price": "double",
    "express": "boolean",
    "depot": "int",
    "serial": "decimal(21,0)",
    "ship_note": "string",
    "spare": "string",
}

# Split a CSV line into fields, unquoting quoted fields and converting empty ones to NULL.
LINE_VALUES = r"""list_transform(regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1), lambda f:
    nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, ''))"""

OBJECTS = rf"""
WITH objects AS (
    SELECT *, octet_length(encode(content)) AS size_bytes, 'out_' || split_part(object_key, '.', 1) AS out_name,
           CASE WHEN size_bytes < 3 THEN 'too_small'
                WHEN lower(object_key[-4:]) NOT IN ('.csv', '.txt') THEN 'bad_extension' ELSE 'ok' END AS verdict
    FROM bucket_objects
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY line_no) - 1 AS record_no, {LINE_VALUES} AS fields
    FROM (SELECT object_key, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
          FROM (SELECT object_key, regexp_split_to_array(content, '\r\n|\n|\r') AS texts
                FROM objects WHERE verdict = 'ok'))
    WHERE trim(line, ' ') <> ''
), headers AS (
    SELECT object_key, first(fields ORDER BY line_no) AS names, count(*) - 1 AS row_count,
           list_transform(names, lambda n: coalesce(lower(trim(n, ' ')), '')) AS folded
    FROM lines GROUP BY object_key
), records AS (
    FROM lines JOIN headers USING (object_key) WHERE record_no > 0
)"""

_REQUESTS = f"""{OBJECTS}, requests AS (
    SELECT r.*, out_name, row_count, CASE WHEN filetype = 'parquet' THEN 'parquet' ELSE 'csv' END AS out_format,
           CASE WHEN column_name <> '' THEN 1 ELSE len(names) END::INTEGER AS column_count,
           CASE WHEN o.verdict IS NULL THEN 'missing' WHEN o.verdict <> 'ok' THEN o.verdict
                WHEN names IS NULL THEN 'no_columns'
                WHEN column_name <> '' AND len(list_filter(names, lambda n: lower(n) = lower(column_name))) = 0
                THEN 'unknown_column' ELSE 'ok' END AS verdict
    FROM convert_requests r LEFT JOIN objects o USING (object_key) LEFT JOIN headers USING (object_key)
)"""

_FEED_VALUES = ", ".join(
    f"{parse_sql(f'fields[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in enumerate(FEED_TYPES.items(), 1)
)

_FEED = f"""
WITH filled AS (
    FROM feed_lines WHERE trim(line, ' ') <> ''
), feed AS (
    SELECT {_FEED_VALUES}
    FROM (SELECT {LINE_VALUES} AS fields FROM filled WHERE line_no > (SELECT min(line_no) FROM filled))
)"""


def _all_match_types_sql(*spark_types: str) -> str:
    predicate = " OR ".join(
        f"{parse_sql('value', spark_type)} IS NOT NULL" for spark_type in spark_types
    )
    return f"bool_and({predicate}) FILTER (value IS NOT NULL)"


def _trim_sql(name: str) -> str:
    return f"nullif(trim({name}, ' ' || chr(9)), '') AS {name}"


REQUEST_OUTCOMES = f"""{_REQUESTS}
SELECT request_id, r.verdict, ok.out_name, ok.out_format, ok.column_count, ok.row_count
FROM requests r LEFT JOIN (FROM requests WHERE verdict = 'ok') ok USING (request_id)
"""

OUTPUT_OWNERS = f"""{_REQUESTS}
SELECT out_name, out_format, request_id, object_key, row_count, count(*) OVER target AS request_count,
       count(DISTINCT object_key) OVER target AS source_count
FROM requests WHERE verdict = 'ok'
WINDOW target AS (PARTITION BY out_name, out_format)
QUALIFY row_number() OVER (target ORDER BY requested_at, request_id)
        = CASE out_format WHEN 'csv' THEN 1 ELSE request_count END
"""

TYPED_FEED = f"{_FEED} FROM feed"

TRIMMED_FEED = f"""{_FEED}
SELECT * REPLACE ({", ".join(_trim_sql(name) for name, dtype in FEED_TYPES.items() if dtype == "string")}) FROM feed
"""

SHIPPING_NOTES = f"{_FEED} SELECT ship_note FROM feed"

UNKNOWN_PARTS = f"""{_FEED}
SELECT partnumber, count(*) AS record_count, sum(qty)::BIGINT AS total_qty, min(ordered_at) AS first_ordered_at
FROM feed ANTI JOIN attr_stage USING (partnumber) WHERE partnumber IS NOT NULL GROUP BY partnumber
"""

MANIFEST = rf"""{OBJECTS}
SELECT object_key, size_bytes, verdict, regexp_full_match(content, '[ \r\n]*') AS no_columns, out_name FROM objects
"""

FOLDER_TOTALS = f"""{OBJECTS}
SELECT object_key[1:ends] AS folder, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (verdict = 'ok') AS accepted_count, max(modified_at) AS newest_at
FROM (SELECT *, unnest(range(length(object_key) + 1)) AS ends FROM objects)
WHERE ends = 0 OR object_key[ends] = '/' GROUP BY folder
"""

INFERRED_COLUMNS = f"""{OBJECTS}
SELECT object_key, (place - 1)::INTEGER AS col_no, column_name,
       CASE WHEN {_all_match_types_sql("int")} THEN 'int' WHEN {_all_match_types_sql("bigint")} THEN 'bigint'
            WHEN {_all_match_types_sql("decimal(38,0)")} THEN 'decimal' WHEN {_all_match_types_sql("double")} THEN 'double'
            WHEN {_all_match_types_sql("boolean")} THEN 'boolean' WHEN {_all_match_types_sql("date")} THEN 'date'
            WHEN {_all_match_types_sql("date", "timestamp_ntz")} THEN 'timestamp' ELSE 'string' END AS inferred_type,
       count(record_no) - count(value) AS null_count
FROM (SELECT object_key, place, column_name, record_no, fields[place] AS value
      FROM (SELECT object_key, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM headers)
      LEFT JOIN records USING (object_key))
GROUP BY object_key, place, column_name
"""

PREVIEWS = f"""{OBJECTS}
SELECT object_key, record_no::INTEGER AS record_no, names AS column_names, list_resize(fields, len(names)) AS cells
FROM records WHERE record_no <= 3
"""

RAGGED_RECORDS = f"""{OBJECTS}
SELECT object_key, line_no, len(names)::INTEGER AS expected_fields, len(fields)::INTEGER AS found_fields, line
FROM records WHERE len(names) <> len(fields)
"""

RECORDS_BY_NAME = f"""{OBJECTS}
SELECT object_key, record_no,
       map_from_entries(list_filter(list_zip(folded, fields),
           lambda e, i: e[1] <> '' AND list_position(folded, e[1]) = i AND e[2] IS NOT NULL)) AS cells
FROM records
"""

HEADER_DRIFT = f"""{OBJECTS}
SELECT object_key, previous_key,
       list_sort(list_distinct(list_filter(folded, lambda n: NOT list_contains(earlier, n)))) AS added,
       list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(folded, n)))) AS removed
FROM (SELECT object_key, folded, lag(object_key) OVER w AS previous_key, lag(folded) OVER w AS earlier
      FROM objects JOIN headers USING (object_key)
      WINDOW w AS (PARTITION BY string_split(object_key, '/')[:-2] ORDER BY modified_at, object_key))
WHERE folded <> earlier
"""

DUPLICATE_UPLOADS = f"""{OBJECTS}
SELECT object_key, first(object_key) OVER (PARTITION BY content ORDER BY modified_at, object_key) AS original_key,
       size_bytes, count(*) OVER (PARTITION BY content) AS copy_count
FROM objects WHERE size_bytes >= 3 QUALIFY object_key <> original_key
"""

LOSSY_COLUMNS = f"""{OBJECTS}, cells AS (
    SELECT object_key, col_no, column_name, trim(fields[col_no + 1], ' ') AS value
    FROM (SELECT *, (generate_subscripts(names, 1) - 1)::INTEGER AS col_no, unnest(names) AS column_name FROM records)
), judged AS (
    SELECT object_key, col_no, column_name,
           CASE WHEN {_all_match_types_sql("int")} THEN 'int' WHEN {_all_match_types_sql("bigint")} THEN 'bigint'
                WHEN {_all_match_types_sql("decimal(38,0)")} THEN 'decimal' WHEN {_all_match_types_sql("double")} THEN 'double'
           END AS inferred_type,
           count(value) AS value_count,
           count(*) FILTER (regexp_matches(value, '^[+-]?0[0-9]')) AS zero_padded,
           count(DISTINCT value) - CASE inferred_type WHEN 'double' THEN count(DISTINCT {parse_sql("value", "double")})
                                   ELSE count(DISTINCT {parse_sql("value", "decimal(38,0)")}) END AS merged_texts
    FROM cells GROUP BY object_key, col_no, column_name
)
FROM judged WHERE inferred_type IS NOT NULL AND zero_padded + merged_texts > 0
"""
