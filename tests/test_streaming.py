"""Check that streams match single-batch results despite out-of-order input, restarts and a replayed batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadbay.queries import streams, streams_sql
from loadbay.sinks.batch_history import BatchHistory, stage_file_ids
from loadbay.sinks.batch_table import BatchTable
from loadbay.sources.tables import ATTRIBUTE_COLUMNS, read_table, stream_table
from loadbay.streaming.archives import ArchiveStream
from loadbay.streaming.exports import ExportStream
from loadbay.streaming.objects import ObjectStream
from loadbay.streaming.replies import HourlyResponseCounts, LatestTaskStatuses
from loadbay.streaming.stalled_loads import StalledLoadMonitor
from tests.brute_force import parse_member_file, read_archive_members
from tests.build import read_rows
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams a table through a job in three shuffled micro-batches, stopping after each.

    The second batch fails after its last write but before Spark commits it, so it is replayed on restart.
    """

    def run(job, table: str, last_output: str):
        arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        landing_dir = tmp_path / f"landing/{table}.parquet"
        landing_dir.mkdir(parents=True)

        def inject_failure(write):
            def write_then_fail(self, batch, batch_id):
                write(self, batch, batch_id)
                if Path(self.path).name == last_output:
                    raise RuntimeError("stopped for the test")

            return write_then_fail

        def process_available():
            job.start(
                stream_table(spark, str(landing_dir.parent), table)
            ).awaitTermination()

        for part in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[part::3]),
                landing_dir / f"{part}.parquet",
            )
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped for the test"
                ):
                    patch.setattr(BatchTable, "write", inject_failure(BatchTable.write))
                    patch.setattr(BatchHistory, "add", inject_failure(BatchHistory.add))
                    process_available()
            else:
                process_available()
        return job

    return run


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    ("job", "table", "output", "sql"),
    [
        (
            HourlyResponseCounts,
            "api_responses",
            "counts",
            streams_sql.HOURLY_RESPONSE_COUNTS,
        ),
        (LatestTaskStatuses, "api_responses", "verdicts", streams_sql.TASK_VERDICTS),
        (StalledLoadMonitor, "load_log", "alerts", streams_sql.STALLED_LOADS),
    ],
    ids=["hourly", "verdicts", "stalled"],
)
def test_monitors_match_reference_sql(
    spark, feed, root, awkward_dir, job, table, output, sql
):
    assert_same_rows(
        feed(job(spark, root), table, output).read(), run_sql(sql, awkward_dir)
    )


def test_lines_are_buffered_until_preamble_arrives(spark, feed, root, awkward_dir):
    files = read_table(spark, awkward_dir, "export_files")
    job = feed(
        ExportStream(spark, root, files, ATTRIBUTE_COLUMNS), "export_lines", "table"
    )
    assert_same_rows(job.read(), run_sql(streams_sql.LOADED_LINES, awkward_dir))
    outputs = [
        df.select("file_id", "line_no")
        for df in (job.read(), job.rejected(), job.waiting())
    ]
    body_sql = "SELECT file_id, line_no FROM export_lines SEMI JOIN export_files USING (file_id) WHERE line_no > 5"
    assert_same_rows(
        outputs[0].union(outputs[1]).union(outputs[2]), run_sql(body_sql, awkward_dir)
    )
    assert [row.file_id for row in job.waiting().collect()] == [93]


def test_objects_are_converted_exactly_once(spark, feed, root, awkward_dir):
    job = feed(ObjectStream(spark, root), "bucket_objects", "verdicts")
    assert_same_rows(job.read(), run_sql(streams_sql.CONVERTED_OBJECTS, awkward_dir))
    converted = (
        job.read().where("verdict = 'converted'").orderBy("object_key").collect()
    )
    assert job.tables.catalog().count() == len(converted)
    for row in converted[::5]:
        df = job.tables.read(row.object_key)
        assert (len(df.columns), len(df.collect())) == (row.column_count, row.row_count)


def test_archives_are_loaded_exactly_once(spark, feed, root, awkward_dir):
    job = feed(ArchiveStream(spark, root), "export_archives", "states")
    assert_same_rows(
        job.read().drop("damage"), streams.stream_load_archives(spark, awkward_dir)
    )
    states = {row.archive_id: row for row in job.read().collect()}
    rejected_counts = dict(job.rejected().groupBy("archive_id").count().collect())
    for archive in read_rows(awkward_dir, "export_archives"):
        state = states[archive["archive_id"]]
        files = {
            name: parse_member_file(data)
            for name, data in (read_archive_members(archive["content"]) or {}).items()
        }
        body_line_count = sum(len(file.body) for file in files.values())
        assert rejected_counts.get(state.archive_id, 0) == body_line_count - (
            state.rows_loaded or 0
        )
        if schema_member := state.schema_member:
            expected = [
                row
                for file in files.values()
                for row in file.load_into(files[schema_member], "_")
            ]
            assert_same_rows(
                job.tables.read(f"archive_{archive['archive_id']}"), expected
            )


def test_later_batch_reads_only_compacted_history_directories(spark, tmp_path):
    history = BatchHistory(
        spark,
        str(tmp_path),
        "file_id bigint, entry_id bigint, value bigint",
        ["entry_id"],
    )
    for batch_id in [*range(11), 10]:
        batch_df = spark.sql(
            f"SELECT {batch_id % 3}L AS file_id, {batch_id % 6}L AS entry_id, {batch_id}L AS value"
        )
        history.add(batch_df, batch_id)
    assert sorted(row.value for row in history.read().collect()) == [5, 6, 7, 8, 9, 10]
    matched_df = history.of_files(
        stage_file_ids(spark.sql("SELECT 1L AS file_id")), 10, ["entry_id"]
    )
    assert sorted(row.value for row in matched_df.collect()) == [4, 7]
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "through=7",
        "through=9",
    }
