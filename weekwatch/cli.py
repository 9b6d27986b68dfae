"""The command line: ``python -m weekwatch COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import COMPANY_DOMAIN, SOURCE_LOGS
from weekwatch.models.autoencoder import AutoencoderSettings
from weekwatch.models.detector import ModelStore
from weekwatch.models.forest import ForestSettings
from weekwatch.operators.splitting import Shuffle, TooFewRowsError
from weekwatch.plans import detection, folder_jobs, mail_import, routine
from weekwatch.plans.intake import find_uploads, read_folder
from weekwatch.plans.profile_store import ProfileStore
from weekwatch.plans.settings import Settings
from weekwatch.plans.staging import StagingArea
from weekwatch.plans.sweep import sweep_all_user_weeks
from weekwatch.queries.registry import QUERIES
from weekwatch.session import session_builder
from weekwatch.sources.column_types import profile_columns
from weekwatch.sources.events import LogSchemaError
from weekwatch.sources.listing import UnreachablePathError
from weekwatch.storage.exports import publish, write_exports
from weekwatch.storage.files import join_path
from weekwatch.streaming import ingest, jobs
from weekwatch.streaming.runner import StreamSettings, read_stream

logger = logging.getLogger("weekwatch")

Command = Callable[[SparkSession, argparse.Namespace], None]

_SINGLE_TABLE_STREAMS = {
    "mail-profile": ("mail_log", jobs.mail_profile),
    "auth-alerts": ("auth_log", jobs.auth_alerts),
    "spray-sources": ("auth_log", jobs.spray_sources),
    "drop-redeliveries": ("auth_log", jobs.drop_redeliveries),
    "upload-ingest": ("csv_uploads", ingest.ingest_uploads),
}


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        shuffle=Shuffle(seed=args.seed, aligned=args.aligned),
        autoencoder=AutoencoderSettings(
            bottleneck=args.bottleneck, epochs=args.epochs, seed=args.seed
        ),
        forest=ForestSettings(trees=args.trees, seed=args.seed),
        percentile=args.percentile,
        time_formats=tuple(args.time_formats),
        infer_times=args.infer_times,
        firm_domain=getattr(args, "firm_domain", COMPANY_DOMAIN),
    )


def _load_logs(
    spark: SparkSession, args: argparse.Namespace, output_folder: str, read=read_folder
) -> dict[str, DataFrame]:
    """The logs in the folder ``args.logs``. What has to be set aside is exported as 'quarantine'."""
    logs, reports = read(
        spark, args.logs, time_formats=args.time_formats, infer_times=args.infer_times
    )
    write_exports(reports, output_folder)
    if not logs:
        raise FileNotFoundError(f"{args.logs} holds no usable log.")
    limit = getattr(args, "limit", None)
    return (
        logs
        if limit is None
        else {name: rows.limit(limit) for name, rows in logs.items()}
    )


def _show_reports(run: detection.Detection | None) -> None:
    if run is None:
        logger.warning("No source has all of its logs, so nothing was scored.")
        return
    for name, report in run.reports().items():
        if not name.startswith("score_"):
            print(name)
            report().show(30, truncate=False)


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score, fuse and explain the logs in a folder (Parquet tables, CSV files and ZIP bundles)."""
    logs = _load_logs(spark, args, args.output)
    run = detection.detect(
        logs,
        _build_settings(args),
        explaining=not args.no_tags,
        per_person=args.per_person,
    )
    if run is not None:
        run.write(args.output)
    _show_reports(run)


def detect_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score, fuse and explain uploads (the two upload tables, or a folder of CSV files and ZIP bundles)."""
    _show_reports(
        detection.detect_and_explain_uploads(
            find_uploads(spark, args.uploads), args.output, _build_settings(args)
        )
    )


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a folder's new CSV exports with all their columns, told no schema or time format, and detect anew."""
    _show_reports(
        folder_jobs.nightly_intake(
            spark, args.exports, args.output, _build_settings(args)
        ).detection
    )


def describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the columns and types, the forms of time and the broken records of the CSV files in a folder."""
    columns = profile_columns(
        folder_jobs.read_csv_folder(spark, args.exports, args.output)
    )
    reports = {
        "column_types": columns,
        "time_forms": folder_jobs.folder_time_forms(spark, args.exports),
    }
    write_exports(reports, args.output)
    publish(spark, args.output, [*reports, "quarantine"])


def import_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of tar or ZIP archives of raw messages into a mail log, and print the folder that holds it."""
    print(mail_import.import_mail(spark, args.archives, args.output))


def sweep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge every user-week of the logs in a folder by ten-fold cross-validation."""
    decisions = sweep_all_user_weeks(
        _load_logs(spark, args, args.output), args.output, _build_settings(args)
    )
    decisions.groupBy("models_present", "fused_flag").count().orderBy(
        "models_present", "fused_flag"
    ).show()


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack new uploads into a staging folder and count what has arrived."""
    area = StagingArea(spark, args.staging)
    area.stage(find_uploads(spark, args.uploads))
    area.manifest().groupBy("outcome", "log_name").count().orderBy(
        "outcome", "log_name"
    ).show()


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the score table in a state folder, training first if it has no saved models."""
    logs = _load_logs(
        spark,
        args,
        args.state,
        partial(folder_jobs.landed_logs, state_folder=args.state),
    )
    scores = routine.score_new_weeks(
        logs, args.first_new_week, args.state, _build_settings(args)
    )
    scores.groupBy("source", "ae_flag").count().orderBy("source", "ae_flag").show()


def update_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one named delivery of logs to a profile store."""
    applied = ProfileStore(spark, args.store).apply(
        args.delivery, _load_logs(spark, args, args.store)
    )
    logger.info(
        "Delivery %s %s.",
        args.delivery,
        "is applied" if applied else "was applied before",
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a live job on the Parquet files that arrive in LANDING/TABLE, such as LANDING/auth_log."""

    def arriving(table: str):
        return read_stream(
            spark, join_path(args.landing, table), table, args.files_per_batch
        )

    settings = StreamSettings(interval=args.interval, table_slices=args.slices)
    if args.job == "host-profile":
        job = jobs.host_profile(
            {name: arriving(f"{name}_log") for name in SOURCE_LOGS["host"]},
            args.state,
            settings,
        )
    elif args.job == "auth-scoring":
        models = ModelStore(spark, args.models or join_path(args.state, "models"))
        job = jobs.auth_scoring(arriving("auth_log"), models, args.state, settings)
    else:
        table, start = _SINGLE_TABLE_STREAMS[args.job]
        job = start(arriving(table), args.state, settings)
    job.finish().show(truncate=False)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the collector's tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_time_option(parser: argparse.ArgumentParser) -> None:
    about = "a further pattern for times given as text, such as 'dd.MM.yyyy HH:mm'; may be repeated"
    parser.add_argument(
        "--time-format", action="append", default=[], dest="time_formats", help=about
    )
    parser.add_argument(
        "--infer-times",
        action="store_true",
        help="find each CSV file's form of time by its texts",
    )


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    defaults = Settings()
    _add_time_option(parser)
    parser.add_argument(
        "--aligned",
        action="store_true",
        help="one split order for all sources, so that votes combine",
    )
    parser.add_argument(
        "--percentile",
        type=float,
        default=defaults.percentile,
        help="of the validation errors",
    )
    parser.add_argument(
        "--bottleneck", type=int, default=defaults.autoencoder.bottleneck
    )
    parser.add_argument("--epochs", type=int, default=defaults.autoencoder.epochs)
    parser.add_argument("--trees", type=int, default=defaults.forest.trees)
    parser.add_argument("--seed", type=int, default=defaults.shuffle.seed)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weekwatch", description="Find unusual user-weeks in security logs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *folders: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        own.set_defaults(run=run)
        for folder in folders:
            own.add_argument(folder)
        return own

    own = command(detect, "logs", "output")
    own.add_argument(
        "--no-tags",
        action="store_true",
        help="detect only, without indicators and tags",
    )
    own.add_argument(
        "--per-person",
        action="store_true",
        help="link each person's accounts and addresses first",
    )
    own.add_argument(
        "--firm-domain",
        default=COMPANY_DOMAIN,
        help="whose mail addresses belong to accounts",
    )
    own.add_argument(
        "--limit",
        type=int,
        help="read at most this many rows of each log, for a quick trial",
    )
    _add_model_options(own)

    _add_model_options(command(detect_uploads, "uploads", "output"))
    _add_model_options(command(sweep, "logs", "output"))
    _add_model_options(command(nightly, "exports", "output"))
    command(stage, "uploads", "staging")
    command(describe, "exports", "output")
    command(import_mail, "archives", "output")

    own = command(score, "logs", "state")
    own.add_argument(
        "--first-new-week",
        type=date.fromisoformat,
        required=True,
        help="earlier weeks are history",
    )
    _add_model_options(own)

    own = command(update_profiles, "logs", "store")
    own.add_argument("--delivery", required=True, help="a name such as 2025-01")
    _add_time_option(own)

    own = command(stream)
    own.add_argument(
        "job", choices=["host-profile", "auth-scoring", *_SINGLE_TABLE_STREAMS]
    )
    own.add_argument("landing")
    own.add_argument("state")
    own.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )
    own.add_argument("--files-per-batch", type=int)
    own.add_argument(
        "--slices",
        type=int,
        default=StreamSettings.table_slices,
        help="parts per week of the table",
    )
    own.add_argument("--models", help="the folder of saved models, for auth-scoring")

    own = command(query)
    own.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    own.add_argument("tables")
    own.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1, with a message instead of a traceback, for input that cannot be used."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args)
    except (
        LogSchemaError,
        TooFewRowsError,
        FileNotFoundError,
        FileExistsError,
        UnreachablePathError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
