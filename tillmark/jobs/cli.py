"""The command line of the report job.

It prints a JSON run summary. The exit status is 0 on success, 1 if a month failed, 2 if the run was
rejected before it began, and 130 if it was stopped by a signal or its timeout. With --publish-staged
it is 1 if a slice was held or had expired, and with --expire if a table or its files could not go.
"""

from __future__ import annotations

import argparse
import json
import logging
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, fields, replace

from pyspark.sql import SparkSession

from tillmark.jobs.audit import AuditDecision, publish_staged
from tillmark.jobs.incremental import IncrementalRun
from tillmark.jobs.report_run import ReportRun
from tillmark.jobs.settings import Settings, load_settings
from tillmark.jobs.staging import StagingCleaner, CleanupStatus
from tillmark.session import build_session, is_local_mode

EXIT_REJECTED = 2

_MODES = {
    "incremental": "compute only the slices whose receipts got new rows since they were published",
    "stage-only": "stage the slices for review and publish nothing",
    "publish-staged": "audit the staged slices and publish the sound ones, without reading a source",
    "expire": "only drop the expired staging tables",
}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the report job and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(options.pop("log_level"))
    mode = options.pop("mode")
    try:
        settings = load_settings(options.pop("settings"), **options)
        spark = spark or build_session(settings=settings.spark_settings)
        settings = _with_persistent_destination(settings, spark)
        if mode not in ("expire", "publish-staged"):
            run = (IncrementalRun if mode == "incremental" else ReportRun)(
                spark, settings
            )
    except (OSError, ValueError) as error:
        logger.error("Nothing was published: %s", error)
        return EXIT_REJECTED
    if mode == "expire":
        return _run_staging_cleanup(spark, settings)
    if mode == "publish-staged":
        return _run_publish_staged(spark, settings)
    if mode == "stage-only":
        print(
            json.dumps(
                {str(key): table.location for key, table in run.stage_only().items()}
            )
        )
        return 0
    with _handle_stop_signals(run):
        summary = run.run()
    print(summary.to_json())
    return summary.exit_code


def _run_staging_cleanup(spark: SparkSession, settings: Settings) -> int:
    result = StagingCleaner(settings.staging_area(spark)).drop_expired(settings.clock())
    print(json.dumps(asdict(result)))
    return int(result.status is not CleanupStatus.DONE)


def _run_publish_staged(spark: SparkSession, settings: Settings) -> int:
    audits = publish_staged(spark, settings)
    print(json.dumps([asdict(audit) for audit in audits], default=str))
    return int(any(audit.decision != AuditDecision.PUBLISHED for audit in audits))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmark",
        description=__doc__,
        epilog=Settings.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("--settings", metavar="FILE", help="TOML, JSON or YAML file")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    mode_group = parser.add_mutually_exclusive_group()
    for mode, help_text in _MODES.items():
        mode_group.add_argument(
            f"--{mode}", dest="mode", action="store_const", const=mode, help=help_text
        )
    for setting in fields(Settings):
        parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            metavar="VALUE",
            default=argparse.SUPPRESS,
        )
    return parser


def _with_persistent_destination(settings: Settings, spark: SparkSession) -> Settings:
    """Default ``destination_path`` to a warehouse location when the destination is in an in-memory catalog.

    Without a metastore the catalog is lost when the process exits, so the next run can only find the table by path.
    """
    in_session_catalog = settings.destination.count(".") == 1
    is_ephemeral = (
        in_session_catalog
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if settings.destination_path or not is_ephemeral:
        return settings
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local_mode(spark):
        raise ValueError(
            f"{warehouse_dir} may be local to this machine; give a destination_path that executors share"
        )
    return replace(settings, destination_path=f"{warehouse_dir}/{settings.destination}")


@contextmanager
def _handle_stop_signals(run: ReportRun) -> Iterator[None]:
    """Request that the run stop on SIGTERM or SIGINT, and restore the previous signal handlers on exit."""
    signals = (signal.SIGTERM, signal.SIGINT)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: run.request_stop())
        for signum in signals
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
