"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.steps`."""

from loadbay.queries import converter_sql
from loadbay.queries.converter_sql import MANIFEST, TRIMMED_FEED, TYPED_FEED
from loadbay.queries.exports_sql import EXPORTS
from loadbay.queries.service_sql import RESPONSE_CTES
from loadbay.queries.streams_sql import LOADED_LINES

_FEED_RECORDS = (
    "(FROM feed_lines WHERE trim(line, ' ') <> '' ORDER BY line_no OFFSET 1)"
)

OBJECT_KEY_EXISTENCE = """
SELECT request_id, object_key, object_key IN (SELECT object_key FROM bucket_objects) AS found FROM convert_requests
"""
MIN_SIZE_OBJECTS = (
    f"SELECT object_key, size_bytes FROM ({MANIFEST}) WHERE size_bytes >= 3"
)
CSV_OBJECTS = "SELECT object_key FROM bucket_objects WHERE object_key ILIKE '%.csv' OR object_key ILIKE '%.txt'"
BLANK_OBJECTS = f"SELECT object_key FROM ({MANIFEST}) WHERE no_columns"
OUTPUT_NAMES = f"SELECT object_key, out_name FROM ({MANIFEST})"

ORDERED_PARTS = f"SELECT partnumber FROM ({TYPED_FEED})"
TRIMMED_NOTES = f"SELECT ship_note FROM ({TRIMMED_FEED})"
FIRST_RECORDS = f"""
SELECT line_no, list_resize({converter_sql.LINE_VALUES}, {len(converter_sql.FEED_TYPES)}) AS cells
FROM {_FEED_RECORDS} ORDER BY line_no LIMIT 3
"""
RECORD_COUNT = f"SELECT count(*) AS row_count FROM {_FEED_RECORDS}"

SUCCESSFUL_RESPONSES = """
SELECT DISTINCT response_id, kind, status_code FROM api_responses WHERE status_code BETWEEN 200 AND 399
"""
ALL_CATALOG_ITEMS = f"""WITH {RESPONSE_CTES}
SELECT response_id, (generate_subscripts(docs, 1) - 1)::INTEGER AS item_no,
       unnest(docs) ->> 'table_name' AS table_name
FROM (SELECT *, json_extract(doc, '$.items[*]') AS docs FROM replies WHERE kind = 'catalog')
"""
DISTINCT_TABLE_NAMES = f"""WITH {RESPONSE_CTES}
SELECT response_id, list(table_name ORDER BY item_no) AS table_names
FROM (SELECT response_id, table_name, min(item_no) AS item_no FROM items GROUP BY ALL) GROUP BY ALL
"""
TASK_CLASSES = f"WITH {RESPONSE_CTES} SELECT response_id, task_id, task_verdict AS verdict FROM all_tasks"
FIRST_LINKS = f"""WITH {RESPONSE_CTES}
SELECT response_id, doc ->> '$.items[0].links[0].href' AS href FROM replies WHERE kind = 'links'
"""

FILES_PER_RUN = (
    "SELECT run_id, count(*) AS file_count FROM export_files GROUP BY run_id"
)
WIDEST_HEADER = f"{EXPORTS} SELECT path, names, spark_types FROM widest"
FIRST_HEADER = (
    f"{EXPORTS} SELECT path, names, spark_types FROM sound ORDER BY path LIMIT 1"
)
BODY_LINES = f"{EXPORTS} SELECT file_id, line_no, line FROM body"
STRIPPED_LINES = (
    r"SELECT file_id, line_no, replace(line, '\', '') AS line FROM export_lines"
)
UNDERSCORED_LINES = (
    r"SELECT file_id, line_no, replace(line, '\', '_') AS line FROM export_lines"
)
SPLIT_LINES = (
    "SELECT file_id, line_no, string_split(line, ',') AS fields FROM export_lines"
)
NULLED_FIELDS = f"""
SELECT * REPLACE (list_transform(fields, lambda x: nullif(x, 'None')) AS fields) FROM ({SPLIT_LINES})
"""
PADDED_FIELDS = rf"""{EXPORTS}
SELECT b.file_id, line_no, list_transform(w.spark_types, lambda t, i:
           CASE WHEN i <= b.width THEN replace(raw_fields[i], '\', '') WHEN t = 'string' THEN '' END) AS fields
FROM well_formed b, widest w
"""
RECREATED_TABLE = (
    f"{EXPORTS} SELECT 0::BIGINT AS row_count, names AS column_names FROM widest"
)
APPENDED_TABLE = f"FROM attr_stage UNION ALL SELECT * EXCLUDE (file_id, line_no) FROM ({LOADED_LINES})"
FAN_ROWS = "FROM attr_stage WHERE attrgroup = 'fan'"
MOST_SEARCHED_ROWS = " UNION ALL ".join(f"""
    SELECT *, '{column}' AS searched FROM attr_stage
    WHERE {column} = (SELECT {column} FROM attr_lookups WHERE {column} NOTNULL
                      GROUP BY ALL ORDER BY count(*) DESC, {column} DESC LIMIT 1)
    """ for column in ("model", "attrgroup", "partnumber"))
