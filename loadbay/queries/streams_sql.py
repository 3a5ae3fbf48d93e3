"""DuckDB SQL batch equivalents of the final tables produced by :mod:`loadbay.queries.streams`."""

from loadbay.queries.converter_sql import OBJECTS
from loadbay.queries.loaders_sql import VALIDATED_BY_ATTRIBUTE_TYPES, POSITIONAL_COLUMNS
from loadbay.queries.service_sql import RESPONSE_CTES

LOADED_LINES = f"""{VALIDATED_BY_ATTRIBUTE_TYPES}
SELECT file_id, line_no, {POSITIONAL_COLUMNS} FROM checked WHERE reason IS NULL
"""

CONVERTED_OBJECTS = f"""{OBJECTS}
SELECT object_key,
       CASE WHEN verdict <> 'ok' THEN verdict WHEN names IS NULL THEN 'no_columns' ELSE 'converted' END AS verdict,
       CASE WHEN names IS NOT NULL THEN out_name END AS out_name, len(names)::INTEGER AS column_count, row_count
FROM objects LEFT JOIN headers USING (object_key)
"""

TASK_VERDICTS = f"""WITH {RESPONSE_CTES}
SELECT run_id, response_id, task_verdict AS verdict, task_id,
       (SELECT count(*) FROM replies r WHERE r.run_id = t.run_id AND r.kind = 'task') AS attempts
FROM tasks t
"""

HOURLY_RESPONSE_COUNTS = """
SELECT date_trunc('hour', received_at) AS hour_start, kind, count(*) AS reply_count,
       count(*) - count(*) FILTER (status_code BETWEEN 200 AND 399) AS bad_status_count,
       count(*) - count(status_code) AS no_answer_count
FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
"""

STALLED_LOADS = """
WITH ends AS (FROM load_log WHERE outcome IN ('committed', 'failed'))
SELECT DISTINCT entry_id, file_id, logged_at AS started_at,
       (SELECT min(e.logged_at) FROM ends e WHERE e.file_id = s.file_id
        AND e.logged_at > s.logged_at + INTERVAL 600 SECOND) AS ended_at
FROM load_log s
WHERE outcome = 'started' AND NOT EXISTS (
    FROM ends e WHERE e.file_id = s.file_id
    AND e.logged_at BETWEEN s.logged_at AND s.logged_at + INTERVAL 600 SECOND)
"""
