"""The extract command for loading a directory of downloaded ZIP files into one target table of any type."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from loadbay.functions.export_format import BACKSLASH
from loadbay.jobs import archives, runs
from loadbay.jobs.archives import MEMBER_KEY, ArchiveReport
from loadbay.operators import rows
from loadbay.operators.headers import is_valid_header, header_to_schema
from loadbay.plans.evaluation import run_concurrently
from loadbay.plans.joins import lookup_join
from loadbay.plans.ordering import number_rows
from loadbay.plans.staging import Staged, checkpoint, stage
from loadbay.sinks.tables import ParquetTable, Table
from loadbay.sources import archives as zips
from loadbay.sources.downloads import resolve_downloads

log = logging.getLogger(__name__)

NOT_SET = -1


@dataclass(frozen=True)
class MemberRange:
    """The ``limit`` and ``offset`` that select which members to extract, ordered by member name."""

    limit: int = NOT_SET
    offset: int = NOT_SET

    def __post_init__(self):
        if min(self.limit, self.offset) < NOT_SET:
            raise ValueError(f"limit and offset must be counts, or {NOT_SET} for none")

    def of(self, members: DataFrame) -> DataFrame:
        if self == MemberRange():
            return members
        position = col("item_no") - max(self.offset, 0)
        in_range = (
            position > 0 if self.limit == NOT_SET else position.between(1, self.limit)
        )
        return (
            number_rows(members, ["member_name"], "item_no")
            .where(in_range)
            .drop("item_no")
        )


def extract_downloads(
    responses: DataFrame,
    directory: str,
    index: DataFrame,
    target: Table,
    work_root: str,
    member_range: MemberRange = MemberRange(),
    characters: str = BACKSLASH,
) -> ArchiveReport:
    """Rebuild ``target`` from the archives in ``directory`` that were downloaded for ready runs.

    ``index`` has each download's archive_id, path, href and downloaded_at. Members are deduplicated by
    name, keeping the latest even if it is invalid. The schema comes from the widest valid header among
    the selected members, columns are matched by position, and ``characters`` are removed. The archives
    are read in place and are not modified.

    Writes the ``downloads``, ``unreadable``, ``rejected`` and ``left_out`` (members that are superseded
    or outside ``member_range``) tables under ``work_root``. If no header is valid, raises an error and
    leaves the existing table unchanged.
    """
    start_time = time.monotonic()
    spark = responses.sparkSession

    def get_work_table(name: str) -> Table:
        return ParquetTable(spark, f"{work_root}/{name}")

    run_status_df, downloads = run_concurrently(
        spark,
        lambda: runs.extract(responses, get_work_table("downloads")),
        lambda: resolve_downloads(directory, index),
    )
    links_df = run_status_df.where("verdict = 'ready'").select("href").distinct()
    matched_downloads = stage(
        lookup_join(downloads, links_df, ["href"], spread_by=["archive_id"])
    )
    chunks = zips.stage_chunks(matched_downloads.rows.dropna(subset="directory")).rows
    missing_df = matched_downloads.rows.where("directory IS NULL").select(
        "archive_id", lit("the file is missing")
    )
    unreadable_count, members = run_concurrently(
        spark,
        lambda: archives.report_unreadable(
            zips.unreadable(chunks).union(missing_df), get_work_table("unreadable")
        ),
        lambda: _validate_members(chunks, matched_downloads, member_range),
    )
    schema = header_to_schema(members.metrics["widest"])

    selected_members = members.where("reason IS NULL").select(*MEMBER_KEY)
    selected_chunks_df = lookup_join(
        chunks.dropna(subset="text"),
        selected_members,
        MEMBER_KEY,
        spread_by=["first_line_no"],
    )
    validated_df = rows.cast_by_position(
        archives.get_member_body_lines(selected_chunks_df),
        schema,
        characters=characters,
    )
    accepted_df, rejected_df = rows.split_accepted_rejected(
        validated_df, ["row.*"], MEMBER_KEY
    )
    rejected_count, _ = run_concurrently(
        spark,
        lambda: get_work_table("rejected").replace(rejected_df),
        lambda: get_work_table("left_out").replace(
            members.rows.dropna(subset="reason").select(*MEMBER_KEY, "reason")
        ),
    )
    loaded_count = target.replace(accepted_df)
    elapsed_seconds = round(time.monotonic() - start_time, 3)
    report = ArchiveReport(
        members.metrics["chosen"],
        unreadable_count,
        loaded_count,
        rejected_count,
        elapsed_seconds,
    )
    log.info("%s", report)
    return report


def _validate_members(
    chunks: DataFrame, downloads: Staged, member_range: MemberRange
) -> Staged:
    """Return every member with its header and the ``reason`` for skipping it, or null if it is selected."""
    headers_df = chunks.where("first_line_no = 1").select(
        *MEMBER_KEY, "width", "names", "spark_types", "problem"
    )
    download_times = downloads.select("archive_id", "downloaded_at")
    members_df = checkpoint(
        lookup_join(
            headers_df, download_times, ["archive_id"], spread_by=["member_name"]
        )
    )
    latest_archive_id = F.max(struct("downloaded_at", "archive_id"))[
        "archive_id"
    ].alias("archive_id")
    latest_df = members_df.groupBy("member_name").agg(latest_archive_id)
    flagged_df = members_df.join(
        latest_df.withColumn("is_latest", lit(True)), list(MEMBER_KEY), "left"
    ).join(
        member_range.of(latest_df).withColumn("is_item", lit(True)),
        list(MEMBER_KEY),
        "left",
    )
    skip_reason = when(isnull("is_latest"), "superseded").when(
        isnull("is_item"), "not_among_items"
    )
    is_selected = isnull("reason")
    return stage(
        flagged_df.withColumn("reason", skip_reason),
        chosen=count_if(is_selected),
        widest=F.max(
            when(
                is_selected & is_valid_header(),
                struct("width", "names", "member_name", "spark_types"),
            )
        ),
    )
