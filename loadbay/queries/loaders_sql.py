"""DuckDB SQL equivalents of the queries in :mod:`loadbay.queries.loaders`."""

from loadbay.queries.exports_sql import (
    VALIDATED_BY_WIDEST,
    EXPORTS,
    build_validation_cte,
    field,
)
from loadbay.queries.service_sql import RESPONSE_CTES
from loadbay.queries.values_sql import ATTRIBUTE_TYPES, parse_sql

_KEY_COLUMNS = "model, attrgroup, partnumber"


def _positional_column_sql(name: str, spark_type: str) -> str:
    position = f"list_position(target_names, '{name}')"
    padded_value = f"CASE WHEN {position} > width THEN '' ELSE fields[{position}] END"
    return f"{parse_sql(padded_value, spark_type)} AS {name}"


POSITIONAL_COLUMNS = ", ".join(
    _positional_column_sql(*column) for column in ATTRIBUTE_TYPES.items()
)

VALIDATED_BY_ATTRIBUTE_TYPES = EXPORTS + build_validation_cte(
    f"SELECT *, {list(ATTRIBUTE_TYPES)} AS target_names, {list(ATTRIBUTE_TYPES.values())} AS target_types FROM body"
)

_VALIDATED_BY_RUN = EXPORTS + build_validation_cte(
    "FROM body LEFT JOIN (SELECT DISTINCT ON (run_id) run_id, names AS target_names, spark_types AS target_types "
    "FROM sound ORDER BY width DESC, names DESC, path DESC) USING (run_id)"
)

_PARSED_BY_NAME = f"""{EXPORTS}, named AS (
    SELECT *, {", ".join(f"{parse_sql(field(name), dtype)} AS {name}" for name, dtype in ATTRIBUTE_TYPES.items())}
    FROM well_formed
    WHERE {" AND ".join(f"({name} IS NOT NULL OR {field(name)} IS NULL)" for name in ATTRIBUTE_TYPES)}
)"""

REBUILT_TABLE = f"{VALIDATED_BY_WIDEST} SELECT {POSITIONAL_COLUMNS} FROM checked WHERE reason IS NULL"

REBUILT_TABLE_BY_NAME = f"""{_PARSED_BY_NAME}
SELECT file_id, line_no, {", ".join(ATTRIBUTE_TYPES)},
       map_from_entries(list_filter(list_zip(names, fields), lambda e: e[1] NOT IN {tuple(ATTRIBUTE_TYPES)})) AS extras
FROM named
"""

LABEL_TOTALS = f"""
SELECT attrgroup, count(*) AS row_count, count(*) - count(label) AS null_labels,
       count(*) FILTER (label = '') AS empty_labels, sum(length(label))::BIGINT AS label_length,
       sum(qty)::BIGINT AS total_qty
FROM ({REBUILT_TABLE}) GROUP BY attrgroup
"""

REJECTED_LINES = f"""{VALIDATED_BY_WIDEST}
SELECT file_id, line_no, reason, CASE WHEN reason = 'bad_value' THEN target_names[bad_at] END AS bad_column, line
FROM checked WHERE reason IS NOT NULL
"""

ROWS_AFTER_APPEND = f"""{VALIDATED_BY_ATTRIBUTE_TYPES}
SELECT model, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (SELECT model, false AS added FROM attr_stage
      UNION ALL SELECT fields[1], true FROM checked WHERE reason IS NULL)
GROUP BY model
"""

MERGED_TABLE = f"""{_PARSED_BY_NAME}, newest AS (
    SELECT DISTINCT ON ({_KEY_COLUMNS}) * FROM named
    WHERE model IS NOT NULL AND attrgroup IS NOT NULL AND partnumber IS NOT NULL
    ORDER BY modified_at DESC, path DESC, line_no DESC
)
SELECT {", ".join(f"CASE WHEN list_contains(n.names, '{c}') THEN n.{c} ELSE s.{c} END AS {c}" for c in ATTRIBUTE_TYPES)},
       CASE WHEN n.names IS NULL THEN 'untouched' ELSE 'updated' END AS merge_action
FROM attr_stage s LEFT JOIN newest n USING ({_KEY_COLUMNS})
UNION ALL
SELECT {", ".join(ATTRIBUTE_TYPES)}, 'inserted' FROM newest ANTI JOIN attr_stage USING ({_KEY_COLUMNS})
"""

RUN_LOADS = f"""{_VALIDATED_BY_RUN}, {RESPONSE_CTES}
SELECT r.run_id, verdict = 'ready' AS ready,
       (SELECT names FROM sound s WHERE s.run_id = r.run_id AND verdict = 'ready'
        ORDER BY width DESC, names DESC, path DESC LIMIT 1) AS column_names,
       count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM runs r LEFT JOIN checked c ON c.run_id = r.run_id AND verdict = 'ready'
GROUP BY r.run_id, verdict
"""

_LATEST_DELIVERED = f"""{EXPORTS}, {RESPONSE_CTES}, newest AS (
    SELECT DISTINCT ON (source_table) * FROM sound
    WHERE run_id IN (SELECT run_id FROM runs WHERE verdict = 'ready') ORDER BY modified_at DESC, path DESC
), target AS (
    FROM newest ORDER BY width DESC, names DESC, path DESC LIMIT 1
)""" + build_validation_cte(
    "SELECT *, (SELECT names FROM target) AS target_names, (SELECT spark_types FROM target) AS target_types "
    "FROM body SEMI JOIN newest USING (file_id)"
)

_TYPE_MATCHED_COLUMNS = ", ".join(
    f"CASE WHEN target_types[list_position(target_names, '{name}')] = '{dtype}' THEN {name} END AS {name}"
    for name, dtype in ATTRIBUTE_TYPES.items()
)

LATEST_EXPORTS_TABLE = f"""{_LATEST_DELIVERED}
SELECT {_TYPE_MATCHED_COLUMNS}
FROM (SELECT target_names, target_types, {POSITIONAL_COLUMNS} FROM checked WHERE reason IS NULL)
"""

FILE_COMMITS = f"""{_VALIDATED_BY_RUN}, judged AS (
    SELECT *, problem IS NOT NULL OR first_bad IS NOT NULL AS fails
    FROM headers LEFT JOIN (SELECT file_id, min(line_no) AS first_bad FROM checked
                            WHERE reason <> 'bad_header' GROUP BY ALL) USING (file_id)
), states AS (
    SELECT *, CASE WHEN bool_or(fails) OVER (PARTITION BY run_id ORDER BY path
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'not_reached'
                   WHEN fails THEN 'failed' ELSE 'committed' END AS state
    FROM judged
)
SELECT file_id, run_id, state, CASE state WHEN 'committed' THEN body_lines ELSE 0 END AS rows_loaded,
       CASE state WHEN 'failed' THEN first_bad END AS bad_line_no
FROM states
"""

PUBLISHED_FILES = f"""{EXPORTS}{build_validation_cte("SELECT *, spark_types AS target_types FROM body")}, judged AS (
    SELECT *, problem IS NULL AND file_id NOT IN (SELECT file_id FROM checked WHERE reason IS NOT NULL) AS good,
           row_number() OVER (PARTITION BY source_table ORDER BY modified_at DESC, path DESC) AS age
    FROM headers
)
SELECT *, CASE WHEN published_file_id IS NULL THEN 'never_loaded'
               WHEN refused_since = 0 THEN 'current' ELSE 'stale' END AS state
FROM (SELECT source_table, arg_min(file_id, age) FILTER (good) AS published_file_id,
             coalesce(arg_min(body_lines, age) FILTER (good), 0) AS row_count,
             coalesce(min(age) FILTER (good) - 1, count(*)) AS refused_since
      FROM judged GROUP BY source_table)
"""

CLEANED_TEXT = r"""
SELECT path, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_index,
       replace(line, '\', '_') AS line
FROM export_lines JOIN export_files USING (file_id)
"""

_NIGHTLY = EXPORTS.replace("FROM export_", "FROM nightly_") + build_validation_cte(
    "SELECT *, names AS target_names, spark_types AS target_types FROM body"
)

TABLE_VERSIONS = f"""{_NIGHTLY}
SELECT source_table, row_number() OVER history AS version_no, file_id, modified_at AS valid_from,
       lead(modified_at) OVER history AS valid_to,
       CASE WHEN valid_to IS NULL THEN 'current'
            WHEN valid_to <= (SELECT max(modified_at) FROM headers) - INTERVAL 7 DAY THEN 'expired'
            ELSE 'retained' END AS state,
       CASE WHEN valid_to IS NULL OR valid_to > (SELECT max(modified_at) FROM headers) - INTERVAL 7 DAY
            THEN coalesce(loaded, 0) END AS row_count
FROM sound LEFT JOIN (SELECT file_id, count(*) AS loaded FROM checked WHERE reason IS NULL GROUP BY ALL) USING (file_id)
WINDOW history AS (PARTITION BY source_table ORDER BY modified_at, path)
"""

CURRENT_AFTER_ROLLBACK = f"""
SELECT source_table, version_no + restored::INT AS version_no, if(restored, earlier.file_id, file_id) AS file_id,
       restored, if(restored, earlier.row_count, row_count) AS row_count
FROM (SELECT *, lag(v) OVER (PARTITION BY source_table ORDER BY version_no) AS earlier FROM ({TABLE_VERSIONS}) v),
     LATERAL (SELECT coalesce(100 * row_count < 90 * earlier.row_count, false) AS restored)
WHERE state = 'current'
"""
