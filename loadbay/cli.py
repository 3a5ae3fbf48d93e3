"""Command-line interface: ``loadbay <command> ...``."""

import argparse
import importlib
import logging
import os
import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from loadbay.errors import LoadbayError, VersionNotFoundError
from loadbay.functions.export_format import BACKSLASH
from loadbay.jobs import archives, convert_file, extract, load, runs
from loadbay.jobs.extract_downloads import NOT_SET, MemberRange, extract_downloads
from loadbay.jobs.table_versions import VersionedTables
from loadbay.session import build_session
from loadbay.sinks import versions
from loadbay.sinks.database import DatabaseTable
from loadbay.sinks.drafts import finish_commit
from loadbay.sinks.tables import CatalogTable, ParquetTable, Table
from loadbay.sources.downloads import read_index
from loadbay.sources.exports import Exports
from loadbay.sources.replies import read_api_responses
from loadbay.sources.tables import LOOKUP_COLUMNS, read_table

PASSWORD_ENV_VAR = "LOADBAY_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except (LoadbayError, FileExistsError, FileNotFoundError) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    return 0


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """validate one CSV object, infer its schema and write it as Parquet or CSV"""
    conversion = convert_file.convert_object(
        spark,
        options.bucket,
        options.key,
        options.output_root,
        options.column,
        options.filetype,
    )
    spark.createDataFrame(conversion.preview, conversion.schema).show()
    print(f"{conversion.row_count} records written to {conversion.output}")


def _convert_parts(spark: SparkSession, options: argparse.Namespace) -> None:
    """infer the schema of a table of CSV part files, optionally compressed, and write it as Parquet or CSV"""
    table = convert_file.CsvFile.read_parts(spark, options.directory, options.pattern)
    conversion = convert_file.convert_records(
        table, options.output, options.filetype, options.column
    )
    print(f"{conversion.row_count} records written to {conversion.output}")


def _merge_parts(spark: SparkSession, options: argparse.Namespace) -> None:
    """as convert-parts, but match differing headers by name and take columns from key=value folders"""
    quarantine = ParquetTable(spark, options.refused) if options.refused else None
    table = convert_file.CsvFile.read_parts_by_name(
        spark, options.directory, options.pattern, quarantine
    )
    conversion = convert_file.convert_records(
        table, options.output, options.filetype, options.column
    )
    print(f"{conversion.row_count} records written to {conversion.output}")


def _load_directory(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild a table from a directory of export files, using the widest header as the schema"""
    quarantine = ParquetTable(spark, f"{options.work_root}/rejected")
    target = _get_target_table(spark, options, LOOKUP_COLUMNS)
    print(
        load.load_directory(
            spark, options.directory, target, quarantine, options.strict, options.clean
        )
    )


def _load_archives(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild a table from the ZIP files in a directory, using the first header as the schema"""
    target = _get_target_table(spark, options, ())
    print(
        archives.load_archive_directory(
            spark, options.directory, target, options.work_root, options.clean
        )
    )


def _extract_and_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """determine run statuses from saved API responses and load the ready runs from their run_<n> directories"""
    exports = Exports.from_directory(spark, options.directory)
    runs.extract_and_load(
        read_api_responses(spark, options.replies), exports, options.output_root
    ).show()


def _extract_into(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild one table from the latest exports in the run_<n> directories of the ready runs"""
    responses = read_api_responses(spark, options.replies)
    exports = Exports.from_directory(spark, options.directory)
    target = _get_target_table(spark, options, LOOKUP_COLUMNS)
    print(
        extract.extract_into_target(
            responses, exports, target, options.work_root, options.clean
        )
    )


def _extract_archives(spark: SparkSession, options: argparse.Namespace) -> None:
    """load each ready run's downloaded archive into a separate table"""
    responses, downloads = (
        read_table(spark, options.data_dir, name)
        for name in ("api_responses", "export_archives")
    )
    summary = extract.extract_archives(
        responses, downloads, options.output_root, LOOKUP_COLUMNS, options.clean
    )
    summary.select("table", "origin", "row_count").show()


def _extract_downloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """rebuild one table from the latest members of the ZIP files downloaded by the ready runs"""
    responses = read_api_responses(spark, options.replies)
    index = read_index(spark, options.index)
    target = _get_target_table(spark, options, LOOKUP_COLUMNS)
    members = MemberRange(options.limit, options.offset)
    print(
        extract_downloads(
            responses,
            options.directory,
            index,
            target,
            options.work_root,
            members,
            options.clean,
        )
    )


def _add_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """add a directory's new exports as versions of their source tables and print the paths of expired versions"""
    tables = VersionedTables(spark, options.root)
    tables.load_directory(options.directory, timedelta(options.days))
    for row in tables.expired_locations().toLocalIterator():
        print(row.location)


def _restore_version(spark: SparkSession, options: argparse.Namespace) -> None:
    """restore a source table to a retained version"""
    version_no = VersionedTables(spark, options.root).restore(
        options.source_table, options.version_no
    )
    print(f"{options.source_table} is now at version {version_no}")


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """roll back a target table to the version before its last load"""
    table = (CatalogTable if options.catalog else ParquetTable)(spark, options.target)
    if not (version := versions.previous(table.versions())):
        raise VersionNotFoundError(f"{options.target} has no earlier version")
    table.restore(version)


def _list_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """print the paths of a target table's superseded and incomplete versions that are no longer needed"""
    table = (CatalogTable if options.catalog else ParquetTable)(spark, options.target)
    for version in versions.expired(table.versions(), timedelta(options.days)):
        print(version.location)


def _finish_commit(spark: SparkSession, options: argparse.Namespace) -> None:
    """complete an interrupted commit by moving its remaining files into the directory"""
    file_count = finish_commit(spark, options.directory)
    print(
        f"finished a commit of {file_count} files"
        if file_count
        else "no files were waiting"
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a function of loadbay.queries, such as exports.width_drift, on landing tables"""
    module, _, name = options.name.rpartition(".")
    result = getattr(importlib.import_module(f"loadbay.queries.{module}"), name)(
        spark, options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _get_target_table(
    spark: SparkSession, options: argparse.Namespace, lookup_columns: Sequence[str]
) -> Table:
    if options.jdbc_url:
        password = (
            {"password": os.environ[PASSWORD_ENV_VAR]}
            if PASSWORD_ENV_VAR in os.environ
            else {}
        )
        properties = (
            dict(option.split("=", 1) for option in options.jdbc_option) | password
        )
        return DatabaseTable(
            spark,
            options.jdbc_url,
            options.target,
            lookup_columns,
            properties,
            options.connections,
        )
    return (CatalogTable if options.catalog else ParquetTable)(
        spark, options.target, lookup_columns
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadbay")
    parser.add_argument("--master", help="Spark master URL, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for positional in positionals:
            cmd.add_argument(positional)
        return cmd

    def add_clean_option(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument(
            "--clean",
            default=BACKSLASH,
            metavar="CHARACTERS",
            help="instead of the backslash",
        )
        return cmd

    def add_load_command(
        name: str, handler, *positionals: str
    ) -> argparse.ArgumentParser:
        cmd = add_clean_option(add_command(name, handler, *positionals, "directory"))
        cmd.add_argument(
            "target",
            help="a Parquet folder, or a table name with --catalog or --jdbc-url",
        )
        cmd.add_argument(
            "work_root", help="a folder for rejected lines and other side outputs"
        )
        target_group = cmd.add_mutually_exclusive_group()
        target_group.add_argument(
            "--catalog", action="store_true", help="the target is in Spark's catalog"
        )
        target_group.add_argument("--jdbc-url", help="the target is in this database")
        option_help = f"a connection option such as user=NAME; the password may be in ${PASSWORD_ENV_VAR}"
        cmd.add_argument(
            "--jdbc-option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=option_help,
        )
        cmd.add_argument(
            "--connections",
            type=int,
            default=DatabaseTable.connections,
            help="to the database at once",
        )
        return cmd

    def add_convert_options(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument("--column", help="keep only this column")
        cmd.add_argument(
            "--filetype", type=str.lower, choices=["csv", "parquet"], default="csv"
        )
        return cmd

    def add_parts_command(name: str, handler) -> argparse.ArgumentParser:
        cmd = add_convert_options(add_command(name, handler, "directory", "output"))
        pattern_help = (
            "take only the files whose path has a match of this regular expression"
        )
        cmd.add_argument("--pattern", default="", help=pattern_help)
        return cmd

    def add_retention_option(cmd: argparse.ArgumentParser) -> argparse.ArgumentParser:
        cmd.add_argument(
            "--days",
            type=float,
            default=7,
            help="for which a superseded version is kept",
        )
        return cmd

    add_convert_options(
        add_command("convert", _convert, "bucket", "key", "output_root")
    )
    add_parts_command("convert-parts", _convert_parts)
    add_parts_command("merge-parts", _merge_parts).add_argument(
        "--refused",
        metavar="FOLDER",
        help="list binary and damaged files here, and go on without them",
    )
    add_load_command("load-directory", _load_directory).add_argument(
        "--strict",
        action="store_true",
        help="keep the old table if any line is rejected",
    )
    add_load_command("load-archives", _load_archives)
    add_command(
        "extract-and-load", _extract_and_load, "replies", "directory", "output_root"
    )
    add_load_command("extract-into", _extract_into, "replies")
    add_clean_option(
        add_command("extract-archives", _extract_archives, "data_dir", "output_root")
    )
    downloads = add_load_command(
        "extract-downloads", _extract_downloads, "replies", "index"
    )
    downloads.add_argument(
        "--limit",
        type=int,
        default=NOT_SET,
        help="extract only so many members, in name order",
    )
    downloads.add_argument(
        "--offset", type=int, default=NOT_SET, help="skip so many members first"
    )
    add_retention_option(
        add_command("keep-versions", _add_versions, "directory", "root")
    )
    add_command(
        "restore-version", _restore_version, "root", "source_table"
    ).add_argument("version_no", type=int)
    for cmd in (
        add_command("undo", _rollback, "target"),
        add_retention_option(add_command("expired", _list_expired, "target")),
    ):
        cmd.add_argument(
            "--catalog", action="store_true", help="the target is in Spark's catalog"
        )
    add_command("finish-commit", _finish_commit, "directory")
    add_command("query", _run_query, "name", "data_dir").add_argument(
        "--output", help="save as Parquet here"
    )
    return parser
