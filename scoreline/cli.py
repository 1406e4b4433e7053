"""Command-line interface for the ETL pipeline and its stages, incremental and streaming jobs, and named queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from scoreline.catalog import all_queries
from scoreline.plans import audit, chain, extract, load, transform
from scoreline.quality import deliveries
from scoreline.session import build_session
from scoreline.sources import schemas, storage
from scoreline.sources.archive import FILES_PER_BATCH, Archive
from scoreline.sources.csv_files import CsvOptions
from scoreline.sources.layers import Lake, Layer
from scoreline.sources.rulebook import Rulebook
from scoreline.streaming.goals import GoalAttribution, LiveScorers, find_skewed_matches
from scoreline.streaming.matches import (
    LateReports,
    LiveStandings,
    MatchStates,
    ReportLanding,
)
from scoreline.updates.corrections import StoredMatches, StoredStandings
from scoreline.updates.intake import DeliveryIntake
from scoreline.updates.mart import AppearanceMart
from scoreline.updates.releases import promote
from scoreline.updates.scorer_totals import ScorerTotals

Arguments = argparse.Namespace

_ARCHIVE_HELP = "folder with one <table>.parquet per input table"

# Maps each stream name to its job class and source tables.
STREAMS = {
    "landing": (ReportLanding, ["match_results"]),
    "standings": (LiveStandings, ["match_results"]),
    "late-reports": (LateReports, ["match_results"]),
    "match-states": (MatchStates, ["match_corrections"]),
    "scorers": (LiveScorers, ["player_lines"]),
    "attribution": (GoalAttribution, ["player_lines", "match_results"]),
}


def _create_session(args: Arguments) -> SparkSession:
    return build_session(f"scoreline-{args.command}", args.master, dict(args.conf))


def _build_csv_source(args: Arguments) -> extract.CsvSource:
    options = CsvOptions(
        args.infer_types, args.encoding, args.competition_id, args.lenient
    )
    return extract.CsvSource(args.source, dict(args.file), options)


def _rules(spark: SparkSession, args: Arguments) -> Rulebook:
    return Archive(spark, args.rules).rules if args.rules else Rulebook.default(spark)


def _extract(args: Arguments) -> None:
    """Ingest source CSV files into the raw layer."""
    extract.extract(
        _build_csv_source(args), Layer(_create_session(args), args.raw), args.datasets
    )


def _transform(args: Arguments) -> None:
    """Build the edition, team and scorer tables from the raw layer."""
    spark = _create_session(args)
    raw = Layer(spark, args.raw, dict(args.path))
    transformed = Layer(spark, args.transformed)
    transform.transform(
        raw, transformed, _rules(spark, args), repaired=args.repair_tiebreaks
    )


def _load(args: Arguments) -> None:
    """Publish the dashboard tables from the transformed layer."""
    spark = _create_session(args)
    load.load(
        Layer(spark, args.transformed), Layer(spark, args.outputs), _rules(spark, args)
    )


def _run(args: Arguments) -> None:
    """Run extract, transform and load in order, or resume an interrupted run."""
    spark = _create_session(args)
    lake = Lake.at(spark, args.lake, args.outputs)
    stages = chain.stages(
        _build_csv_source(args),
        lake,
        _rules(spark, args),
        repaired=args.repair_tiebreaks,
    )
    chain.run_stages(lake, stages, args.run_id or uuid4().hex)


def _land(args: Arguments) -> None:
    """Ingest an archive's delivered CSV files as typed tables and quarantine invalid lines."""
    spark = _create_session(args)
    files = Archive(spark, args.archive).deliveries
    target = Layer(spark, args.folder)
    deliveries.land(files, target)
    deliveries.quarantine(files, target).groupBy("dataset", "reason").count().show()


def _add_deliveries(args: Arguments) -> None:
    """Ingest an archive's new deliveries into a lake and publish it. The first run seeds it from the archive tables."""
    archive = Archive(_create_session(args), args.archive)
    intake = DeliveryIntake(Lake.at(archive.spark, args.folder), archive.rules)
    if not intake.has_started:
        intake.start(archive.raw_layer)
    intake.add(archive.deliveries)


def _release(args: Arguments) -> None:
    """Log the diff between staged and published dashboard tables, then publish the staged tables."""
    spark = _create_session(args)
    changes = promote(
        Layer(spark, args.staged),
        Layer(spark, args.published),
        Layer(spark, args.logs),
        args.name,
    )
    changes.groupBy("dataset", "change_kind").count().show()


def _mart(args: Arguments) -> None:
    """Build the appearances star schema from an archive. Existing dimension members keep their surrogate keys."""
    archive = Archive(_create_session(args), args.archive)
    AppearanceMart(archive.spark, args.folder).build(
        archive.lines, archive.matches, archive.editions, archive.rules
    )


def _correct(args: Arguments) -> None:
    """Apply an archive's corrections to the stored matches and standings, building both on the first run."""
    archive = Archive(_create_session(args), args.archive)
    table_path = partial(storage.child, args.folder)
    matches = StoredMatches(archive.spark, table_path("matches"))
    standings = StoredStandings(
        table_path("teams"), archive.matches, archive.editions, archive.rules
    )
    if args.rebuild or not standings.table.exists:
        matches.rebuild(archive.matches)
        standings.rebuild()
    matches.correct(archive.corrections)
    standings.refresh(archive.corrections)


def _add_load(args: Arguments) -> None:
    """Add a batch of player lines to the stored scorer totals and show rank changes among the top scorers."""
    spark = _create_session(args)
    totals = ScorerTotals(spark, args.folder)
    totals.add_load(
        schemas.conform_to_schema(
            spark.read.parquet(args.lines), schemas.PLAYER_LINES, "load"
        ),
        args.load_id,
    )
    totals.movement().orderBy("ranking").show()


def _stream(args: Arguments) -> None:
    """Run a streaming job on an archive's incoming files, resuming from its last checkpoint."""
    archive = Archive(_create_session(args), args.archive)
    job_class, tables = STREAMS[args.name]
    job_args = [
        *(archive.stream(table, args.files_per_batch) for table in tables),
        args.folder,
    ]
    if job_class is LiveScorers:
        job_args.append(archive.rules)
    if job_class is GoalAttribution and not storage.list_subfolders(
        archive.spark, args.folder
    ):
        job_args.append(find_skewed_matches(archive.lines))
    job = job_class(*job_args)
    if args.every:
        job.watch(job.start(args.every))
    else:
        (job.finish() if args.ended else job.catch_up()).show(truncate=40)


def _audit(args: Arguments) -> None:
    """Show the columns, row count, file count and size of each dataset in a layer."""
    audit.audit_layer(Layer(_create_session(args), args.layer)).orderBy(
        "dataset", "column_no"
    ).show(args.rows, False)


def _query(args: Arguments) -> None:
    """Run a query on an archive and show the result or write it to Parquet."""
    result = all_queries()[args.name](_create_session(args), args.archive)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(
            args.output
        )
    else:
        result.show(args.rows, truncate=40)


def _list_queries(_: Arguments) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text}; repeatable",
    )


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    _add_key_value_option(
        parser,
        "--conf",
        "KEY=VALUE",
        "a Spark setting, such as an object store's endpoint",
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="root of the CSV files")
    _add_key_value_option(
        parser,
        "--file",
        "DATASET=NAME",
        "a file or pattern below the root, in place of DATASET.csv",
    )
    parser.add_argument(
        "--competition-id",
        type=int,
        help="the competition of files that have no such column",
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="infer types instead of using the declared ones",
    )
    parser.add_argument(
        "--lenient",
        action="store_true",
        help="read unfit or missing values as null, without failing",
    )
    parser.add_argument("--encoding", default=CsvOptions.encoding)


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        help="folder with stage_rules.parquet and name_rules.parquet; default: built in",
    )


def _add_interpretation_options(parser: argparse.ArgumentParser) -> None:
    help_text = "find tiebreak winners by their whole name, and let the score decide where the text is missing"
    parser.add_argument("--repair-tiebreaks", action="store_true", help=help_text)


def _add_archive_and_folder_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("archive", help=_ARCHIVE_HELP)
    parser.add_argument("folder", help="where the job keeps its tables")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoreline", description="Every path may be an object-store address."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Arguments], None], *option_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    command = add_command(
        "extract", _extract, _add_session_options, _add_source_options
    )
    command.add_argument("raw", help="root of the raw layer")
    command.add_argument("--datasets", nargs="+", default=extract.DATASETS)

    command = add_command(
        "transform",
        _transform,
        _add_session_options,
        _add_rule_options,
        _add_interpretation_options,
    )
    command.add_argument("raw", help="root of the raw layer")
    command.add_argument("transformed", help="root of the transformed layer")
    _add_key_value_option(
        command,
        "--path",
        "DATASET=PATTERN",
        "Parquet files to read in place of RAW/DATASET",
    )

    command = add_command("load", _load, _add_session_options, _add_rule_options)
    command.add_argument("transformed", help="root of the transformed layer")
    command.add_argument("outputs", help="root of the dashboard tables")

    command = add_command(
        "run",
        _run,
        _add_session_options,
        _add_source_options,
        _add_rule_options,
        _add_interpretation_options,
    )
    command.add_argument("lake", help="root of the three layers")
    command.add_argument("--outputs", help="publish here instead of in LAKE/outputs")
    command.add_argument(
        "--run-id", help="the id of a stopped run resumes it; default: a new run"
    )

    command = add_command("audit", _audit, _add_session_options)
    command.add_argument("layer", help="root of any layer")
    command.add_argument("--rows", type=int, default=1000, help="rows to show")

    add_command("land", _land, _add_session_options, _add_archive_and_folder_args)
    add_command(
        "add-deliveries",
        _add_deliveries,
        _add_session_options,
        _add_archive_and_folder_args,
    )
    add_command("mart", _mart, _add_session_options, _add_archive_and_folder_args)

    command = add_command("release", _release, _add_session_options)
    command.add_argument("staged", help="root of the new dashboard tables")
    command.add_argument("published", help="root of the dashboard tables to replace")
    command.add_argument("logs", help="root of the change logs")
    command.add_argument(
        "--name",
        required=True,
        help="a name for this release alone; repeat it to resume",
    )

    command = add_command(
        "correct", _correct, _add_session_options, _add_archive_and_folder_args
    )
    command.add_argument(
        "--rebuild",
        action="store_true",
        help="start from the reports again, as new ones have come",
    )

    command = add_command("add-load", _add_load, _add_session_options)
    command.add_argument("lines", help="Parquet files with the load's player lines")
    command.add_argument("folder", help="where the totals are kept")
    command.add_argument(
        "--load-id", required=True, help="a load whose id is known is not read again"
    )

    command = add_command("stream", _stream, _add_session_options)
    command.add_argument("name", choices=STREAMS)
    _add_archive_and_folder_args(command)
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; default: catch up once",
    )
    trigger_group.add_argument(
        "--ended",
        action="store_true",
        help="no more files will ever come: release waiting lines",
    )
    command.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    command = add_command("query", _query, _add_session_options)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    command.add_argument("archive", help=_ARCHIVE_HELP)
    command.add_argument("--output", help="store the result in this Parquet folder")
    command.add_argument(
        "--overwrite", action="store_true", help="replace the output folder's content"
    )
    command.add_argument("--rows", type=int, default=20, help="rows to show")

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreline").setLevel(logging.INFO)
    args.action(args)
