"""Compare each query's result with an independent reference implementation in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadbay.queries import (
    attributes,
    attributes_sql,
    converter,
    converter_sql,
    exports,
    exports_sql,
    loaders,
    loaders_sql,
    quotes,
    quotes_sql,
    service,
    service_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (converter.convert_csv, converter_sql.REQUEST_OUTCOMES),
    (converter.convert_output_state, converter_sql.OUTPUT_OWNERS),
    (converter.convert_feed_to_parquet, converter_sql.TYPED_FEED),
    (converter.convert_feed_to_csv, converter_sql.TRIMMED_FEED),
    (converter.convert_feed_column, converter_sql.SHIPPING_NOTES),
    (converter.feed_unknown_parts, converter_sql.UNKNOWN_PARTS),
    (converter.bucket_manifest, converter_sql.MANIFEST),
    (converter.bucket_folder_totals, converter_sql.FOLDER_TOTALS),
    (converter.csv_schema_inference, converter_sql.INFERRED_COLUMNS),
    (converter.conversion_value_loss, converter_sql.LOSSY_COLUMNS),
    (converter.csv_preview, converter_sql.PREVIEWS),
    (converter.csv_ragged_records, converter_sql.RAGGED_RECORDS),
    (converter.csv_union_by_name, converter_sql.RECORDS_BY_NAME),
    (converter.csv_header_drift, converter_sql.HEADER_DRIFT),
    (converter.repeated_uploads, converter_sql.DUPLICATE_UPLOADS),
    (loaders.load_exports, loaders_sql.REBUILT_TABLE),
    (loaders.load_exports_by_name, loaders_sql.REBUILT_TABLE_BY_NAME),
    (loaders.load_exports_to_database, loaders_sql.LABEL_TOTALS),
    (loaders.export_quarantine, loaders_sql.REJECTED_LINES),
    (loaders.append_exports, loaders_sql.ROWS_AFTER_APPEND),
    (loaders.upsert_exports, loaders_sql.MERGED_TABLE),
    (loaders.extract_and_load, loaders_sql.RUN_LOADS),
    (loaders.extract_into_target, loaders_sql.LATEST_EXPORTS_TABLE),
    (loaders.load_exports_file_commits, loaders_sql.FILE_COMMITS),
    (loaders.publish_last_good_exports, loaders_sql.PUBLISHED_FILES),
    (loaders.keep_table_versions, loaders_sql.TABLE_VERSIONS),
    (loaders.undo_shrunken_rebuilds, loaders_sql.CURRENT_AFTER_ROLLBACK),
    (loaders.cleaned_text_sink, loaders_sql.CLEANED_TEXT),
    (exports.export_header_scan, exports_sql.FILE_HEADERS),
    (exports.column_ddl, exports_sql.DISTINCT_DDL),
    (exports.run_target_schema, exports_sql.RUN_SCHEMAS),
    (exports.width_drift, exports_sql.WIDTH_DRIFT),
    (exports.declared_type_conflicts, exports_sql.TYPE_CONFLICTS),
    (exports.export_schema_history, exports_sql.SCHEMA_CHANGES),
    (exports.export_snapshot_diff, exports_sql.SNAPSHOT_DIFF),
    (exports.part_qty_history, exports_sql.QUANTITY_PERIODS),
    (exports.replace_impact, exports_sql.REPLACE_IMPACT),
    (exports.export_column_profile, exports_sql.COLUMN_PROFILES),
    (exports.backslash_rule_diff, exports_sql.BACKSLASH_DIFFERENCES),
    (service.extract_runs, service_sql.RUN_VERDICTS),
    (service.catalog_items, service_sql.CATALOG_ITEMS),
    (service.catalog_table_names, service_sql.CATALOG_TABLE_SUMMARY),
    (service.catalog_vs_delivered, service_sql.DELIVERY_RECONCILIATION),
    (service.run_durations, service_sql.RUN_DURATIONS),
    (attributes.keyed_lookups, attributes_sql.LOOKUP_MATCHES),
    (attributes.page_rows, attributes_sql.SAMPLE_PAGES),
    (attributes.stage_repeated_keys, attributes_sql.DUPLICATE_KEYS),
    (attributes.stage_column_profile, attributes_sql.COLUMN_PROFILE),
    (attributes.model_part_components, attributes_sql.MODEL_COMPONENTS),
    (attributes.part_replacement_chains, attributes_sql.REPLACEMENT_CHAINS),
    (quotes.array_build, quotes_sql.BUILT_LISTS),
    (quotes.array_index, quotes_sql.ITEMS_AT_POSITION),
    (quotes.array_slice, quotes_sql.SLICES),
    (quotes.array_concat, quotes_sql.COMBINED_TAGS),
    (quotes.array_delete_at, quotes_sql.REMAINING_TAGS),
    (quotes.array_to_set, quotes_sql.TAG_SETS),
    (quotes.array_max_len, quotes_sql.MAXIMA_AND_LENGTHS),
    (quotes.array_index_of, quotes_sql.SEARCHED_TAG_POSITIONS),
    (quotes.explode_collection, quotes_sql.COLLECTION_ELEMENTS),
    (quotes.array_transform, quotes_sql.PRICES_WITH_TAX),
    (quotes.array_filter, quotes_sql.VOWELS_AND_OTHER_TAGS),
    (quotes.map_from_nested, quotes_sql.GRID_SQUARES),
    (streams.stream_load_exports, streams_sql.LOADED_LINES),
    (streams.stream_convert_objects, streams_sql.CONVERTED_OBJECTS),
    (streams.stream_task_verdicts, streams_sql.TASK_VERDICTS),
    (streams.stream_api_hourly, streams_sql.HOURLY_RESPONSE_COUNTS),
    (streams.stream_stalled_loads, streams_sql.STALLED_LOADS),
    (steps.file_exists, steps_sql.OBJECT_KEY_EXISTENCE),
    (steps.filter_min_size, steps_sql.MIN_SIZE_OBJECTS),
    (steps.filter_extension, steps_sql.CSV_OBJECTS),
    (steps.flag_no_columns, steps_sql.BLANK_OBJECTS),
    (steps.output_name, steps_sql.OUTPUT_NAMES),
    (steps.select_column, steps_sql.ORDERED_PARTS),
    (steps.preview, steps_sql.FIRST_RECORDS),
    (steps.row_count, steps_sql.RECORD_COUNT),
    (steps.parquet_sink, steps_sql.ORDERED_PARTS),
    (steps.csv_sink, steps_sql.TRIMMED_NOTES),
    (steps.filter_http_status, steps_sql.SUCCESSFUL_RESPONSES),
    (steps.json_items_scan, steps_sql.ALL_CATALOG_ITEMS),
    (steps.distinct_first_seen, steps_sql.DISTINCT_TABLE_NAMES),
    (steps.classify_task, steps_sql.TASK_CLASSES),
    (steps.first_link, steps_sql.FIRST_LINKS),
    (steps.file_count, steps_sql.FILES_PER_RUN),
    (steps.widest_schema, steps_sql.WIDEST_HEADER),
    (steps.first_schema, steps_sql.FIRST_HEADER),
    (steps.union_positional, steps_sql.BODY_LINES),
    (steps.strip_backslash, steps_sql.STRIPPED_LINES),
    (steps.replace_backslash, steps_sql.UNDERSCORED_LINES),
    (steps.split_fields, steps_sql.SPLIT_LINES),
    (steps.null_token, steps_sql.NULLED_FIELDS),
    (steps.pad_columns, steps_sql.PADDED_FIELDS),
    (steps.typed_projection, streams_sql.LOADED_LINES),
    (steps.table_replace, steps_sql.RECREATED_TABLE),
    (steps.bulk_append, steps_sql.APPENDED_TABLE),
    (steps.lookup_layout, steps_sql.FAN_ROWS),
    (steps.clustered_lookups, steps_sql.MOST_SEARCHED_ROWS),
]

# Results must not depend on broadcast joins or the session time zone. This zone has a DST gap in the edge-case data.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark, settings):
    """Return the data directory and a future holding the result of each selected query.

    The queries run concurrently because each is too small to saturate the cores.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    queries = [
        case["query"] for case in selected_cases if case["results"] == request.param
    ]
    with settings(
        NON_DEFAULT_SESSION_CONF if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(lambda run: run(spark, data_dir).toArrow(), query)
            for query in queries
        }
    return data_dir, futures


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(results, query, sql):
    data_dir, futures = results
    assert_same_rows(futures[query].result(), run_sql(sql, data_dir))
