"""Command-line interface: ``python -m tillstar <command>``. Under ``spark-submit``, the cluster's settings apply.

Exits with status 1 if an import rejected a file, and 2 for an invalid parameter or a missing input.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillstar.ingest.checks import sample_bad_time_rows
from tillstar.ingest.cleaning import TIME_PARSING_MODES
from tillstar.ingest.corrections import merge_latest, replace_files
from tillstar.ingest.loading import load_sheets
from tillstar.ingest.quarantine import load_with_quarantine
from tillstar.ingest.undo import undo_uploads
from tillstar.maintenance.compaction import TARGET_FILE_BYTES, compact_tables
from tillstar.maintenance.setup import create_star_schema, reset_star_schema
from tillstar.params import ParameterError
from tillstar.plans.folders import READERS, opened_inbox, stage_folder
from tillstar.schema import STAR_TABLES
from tillstar.session import build_session
from tillstar.sources.files import require_path
from tillstar.sources.outputs import FORMATS, write_table
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import open_snapshot, read_star_schema
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.watching import InboxWatcher

JOB_PACKAGES = (
    "plans",
    "ingest",
    "reports",
    "quality",
    "maintenance",
    "duplicates",
    "analytics",
    "models",
    "streaming",
)
OTHER_LOAD_MODES = {
    "quarantine": load_with_quarantine,
    "merge": merge_latest,
    "reload": replace_files,
}

# When called from Python, jobs write reports to the shared directory, which CLI users would not expect.
CLI_DEFAULTS = {"output_dir": "outputs"}

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function whose only positional parameters are ``spark, data_dir``."""
    jobs = {}
    for package in (
        importlib.import_module(f"tillstar.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and inspect.getfullargspec(function).args == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Sales-line analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str, description: str | None = None
    ) -> argparse.ArgumentParser:
        description = description or inspect.getdoc(handler)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for positional in positionals:
            command.add_argument(positional)
        command.set_defaults(run=handler)
        return command

    def add_output_options(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print (default: 50)",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new folder instead",
        )
        command.add_argument("--save-format", choices=FORMATS, default="parquet")
        return command

    command = add_command("setup", _setup, "warehouse_dir")
    command.add_argument(
        "--history", metavar="DATA_DIR", help="fill an empty star from this folder"
    )

    import_parser = add_output_options(
        add_command("import", _import, "warehouse_dir", "input_path")
    )
    import_parser.add_argument(
        "--mode", choices=["standard", *OTHER_LOAD_MODES], default="standard"
    )
    undo_parser = add_output_options(add_command("undo", _undo, "warehouse_dir"))
    undo_parser.add_argument("upload_ids", type=int, nargs="+")
    undo_parser.add_argument(
        "--replace-with",
        metavar="INPUT_PATH",
        help="a file or folder to load in the same commit",
    )
    for command in (
        import_parser,
        undo_parser,
        add_command("receive", _receive, "warehouse_dir", "input_path"),
    ):
        command.add_argument(
            "--format",
            default="xlsx",
            help=f"one or more of {','.join(READERS)} (default: xlsx)",
        )
    watch_parser = add_command("watch", _watch, "warehouse_dir", "inbox_dir")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '5 minutes'",
    )
    for command in (import_parser, undo_parser, watch_parser):
        command.add_argument(
            "--zone", default="UTC", help="the time zone in which the sheets are kept"
        )
        command.add_argument(
            "--time-forms",
            choices=TIME_PARSING_MODES,
            default="strict",
            help="loose takes 1/5/2026 9:05 too",
        )

    command = add_command("reset", _reset, "warehouse_dir")
    command.add_argument(
        "--keep-ids",
        action="store_true",
        help="go on counting instead of restarting ids",
    )
    command = add_command("compact", _compact, "warehouse_dir")
    command.add_argument(
        "--target-mib",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )
    add_output_options(add_command("sql", _sql, "data_dir", "query"))

    for name, job in find_jobs().items():
        command = add_output_options(
            add_command(name, _job, "data_dir", description=inspect.getdoc(job))
        )
        command.set_defaults(job=job)
        for option, default in (job.__kwdefaults__ or {}).items():
            default = CLI_DEFAULTS.get(option, default)
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help="default: %(default)s",
                **_get_argument_options(default),
            )
    return parser


def _get_argument_options(default: object) -> dict:
    """Infer argparse options from a default value. Multiple values are space-separated; date ranges are ``start:end``."""
    if not isinstance(default, tuple):
        return {"type": type(default) if isinstance(default, int | float) else str}
    return {
        "nargs": "+",
        "type": (
            (lambda text: text.partition(":")[::2])
            if isinstance(default[0], tuple)
            else str
        ),
    }


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        write_table(result, options.save, options.save_format)
    elif result.columns == ["msg"]:
        print(result.first().msg)
    else:
        result.show(options.show, truncate=False)


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the star schema's tables and views if they do not exist."""
    create_star_schema(
        Warehouse(spark, options.warehouse_dir),
        read_star_schema(spark, options.history) if options.history else None,
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a file, or a directory of files, into a warehouse."""
    warehouse = Warehouse(spark, options.warehouse_dir)
    with opened_inbox(warehouse, options.input_path, options.format) as sheets:
        if options.mode in OTHER_LOAD_MODES:
            _output_result(
                OTHER_LOAD_MODES[options.mode](
                    warehouse, sheets, options.zone, options.time_forms
                ),
                options,
            )
            return
        report = load_sheets(warehouse, sheets, options.zone, options.time_forms)
        _output_result(report.totals, options)
        _show_findings(
            "Price warnings", report.price_warnings.drop("run_id", "logged_at"), options
        )
        if _show_findings("Refused files", report.refused, options):
            _show_findings("Unreadable times", sample_bad_time_rows(sheets), options)
            raise SystemExit(1)


def _show_findings(
    title: str, findings: DataFrame, options: argparse.Namespace
) -> bool:
    """Print up to ``options.show`` findings under a title. Return False if there are none."""
    if findings.isEmpty():
        return False
    print(title)
    findings.drop("upload_id").show(options.show, truncate=False)
    return True


def _receive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage files in a warehouse for later validation or load jobs."""
    stage_folder(
        Warehouse(spark, options.warehouse_dir), options.input_path, options.format
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the workbooks added to or modified in a directory since the last poll."""
    watcher = InboxWatcher(
        Warehouse(spark, options.warehouse_dir),
        options.inbox_dir,
        options.zone,
        options.time_forms,
    )
    watcher.look()
    if options.every:
        watcher.keep_looking().trigger(
            processingTime=options.every
        ).start().awaitTermination()


def _open_existing_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse_dir)
    if not warehouse.snapshot().version:
        raise FileNotFoundError(f"no warehouse at {options.warehouse_dir}")
    return warehouse


def _reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Truncate the four star schema tables."""
    reset_star_schema(
        _open_existing_warehouse(spark, options), restart_ids=not options.keep_ids
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that repeated loads create in a warehouse's tables."""
    compact_tables(_open_existing_warehouse(spark, options), options.target_mib << 20)


def _undo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back uploads by their upload ids in import_log, and optionally load replacement files."""
    warehouse = _open_existing_warehouse(spark, options)
    upload_ids = spark.createDataFrame(zip(options.upload_ids), "upload_id bigint")
    inbox = (
        opened_inbox(warehouse, options.replace_with, options.format)
        if options.replace_with
        else nullcontext()
    )
    with inbox as replacements:
        _output_result(
            undo_uploads(
                warehouse, upload_ids, replacements, options.zone, options.time_forms
            ),
            options,
        )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against the tables and views in a data directory."""
    require_path(spark, options.data_dir)
    open_snapshot(spark, options.data_dir, STAR_TABLES).register_views()
    _output_result(spark.sql(options.query), options)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    require_path(spark, options.data_dir)
    kwargs = {
        option: getattr(options, option) for option in options.job.__kwdefaults__ or {}
    }
    _output_result(options.job(spark, options.data_dir, **kwargs), options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            options.run(spark, options)
    except (ParameterError, FileNotFoundError) as error:
        parser.exit(2, f"tillstar: {error}\n")
