"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.service`."""

# replies: deduplicated responses, with doc set if the body is a single JSON object. runs: each run's status.
RESPONSE_CTES = """
replies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND ltrim(body, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%'
                            THEN body END AS doc
    FROM api_responses
), items AS (
    SELECT response_id, run_id, received_at, (generate_subscripts(docs, 1) - 1)::INTEGER AS item_no,
           unnest(docs) ->> '$.table_name' AS table_name
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS docs FROM replies
          WHERE kind = 'catalog' AND status_code BETWEEN 200 AND 399)
), latest AS (
    SELECT DISTINCT ON (run_id, kind) * FROM replies ORDER BY received_at DESC, response_id DESC
), all_tasks AS (
    SELECT *, CASE WHEN task_id IS NULL THEN 'error'
                   WHEN coalesce(task_status, '') = '' THEN 'no_status' ELSE 'ready' END AS task_verdict
    FROM (SELECT *, CASE WHEN NOT list_contains(json_keys(doc), 'Error') THEN doc ->> '$.taskId' END AS task_id
          FROM replies WHERE kind = 'task')
), tasks AS (
    FROM all_tasks WHERE response_id IN (SELECT response_id FROM latest)
), requested AS (
    SELECT run_id, table_name, min(item_no) AS item_no FROM items
    WHERE response_id IN (SELECT response_id FROM latest) GROUP BY ALL
), runs AS (
    SELECT run_id, coalesce(table_names, []) AS table_names, task_id, href,
           CASE WHEN table_names IS NULL THEN 'no_tables'
                WHEN task_verdict IS DISTINCT FROM 'ready' THEN coalesce(task_verdict, 'error')
                WHEN href IS NULL THEN 'no_link' ELSE 'ready' END AS verdict
    FROM (SELECT DISTINCT run_id FROM replies)
    LEFT JOIN (SELECT run_id, list(table_name ORDER BY item_no) AS table_names
               FROM requested GROUP BY ALL) USING (run_id)
    LEFT JOIN tasks USING (run_id)
    LEFT JOIN (SELECT run_id, doc ->> '$.items[0].links[0].href' AS href
               FROM latest WHERE kind = 'links') USING (run_id)
)"""

RUN_VERDICTS = f"""WITH {RESPONSE_CTES}
SELECT run_id, verdict, table_names, CASE WHEN verdict <> 'no_tables' THEN task_id END AS task_id,
       CASE WHEN verdict = 'ready' THEN href END AS href
FROM runs
"""

CATALOG_ITEMS = (
    f"WITH {RESPONSE_CTES} SELECT response_id, item_no, run_id, table_name FROM items"
)

CATALOG_TABLE_SUMMARY = f"""WITH {RESPONSE_CTES}
SELECT row_number() OVER (ORDER BY first_item) AS seen_rank, table_name,
       first_item.response_id AS first_response_id, run_count
FROM (SELECT table_name, min(struct_pack(received_at, response_id, item_no)) AS first_item,
             count(DISTINCT run_id) AS run_count FROM items GROUP BY ALL)
"""

DELIVERY_RECONCILIATION = rf"""WITH {RESPONSE_CTES}, delivered AS (
    SELECT run_id, regexp_replace(string_split(path, '/')[-1], '\.csv$', '') AS table_name, count(*) AS files
    FROM export_files GROUP BY ALL
)
SELECT run_id, table_name,
       CASE WHEN files IS NULL THEN 'missing' WHEN item_no IS NULL THEN 'unrequested' ELSE 'delivered' END AS state,
       coalesce(files, 0) AS file_count
FROM (FROM requested WHERE table_name IS NOT NULL) FULL JOIN delivered USING (run_id, table_name)
"""

RUN_DURATIONS = """
WITH files AS (
    SELECT run_id, file_id, (SELECT min(logged_at) FROM load_log l WHERE l.file_id = f.file_id
                             AND outcome = 'committed' AND logged_at >= f.modified_at) AS committed_at
    FROM export_files f
)
SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds
FROM (SELECT run_id, started_at, count(file_id) AS file_count, count(committed_at) AS committed_count,
             CASE WHEN file_count = committed_count THEN max(committed_at) END AS finished_at
      FROM (SELECT run_id, min(received_at) AS started_at FROM api_responses GROUP BY ALL)
      LEFT JOIN files USING (run_id) GROUP BY run_id, started_at)
"""
