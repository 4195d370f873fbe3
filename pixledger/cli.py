"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixledger.conventions import CHANGE_TOPIC, LOG_TABLE, RAW, SERVING, STAGING
from pixledger.errors import ReleaseError
from pixledger.operators.documents import document_texts, validate_annotations
from pixledger.operators.permutation import permutation_split
from pixledger.operators.raw import classify_raw_files, filter_raw_images
from pixledger.operators.splits import DEFAULT_SPLIT, hashed_split, stratified_split
from pixledger.operators.versions import classify_version_transitions
from pixledger.plans import (
    annotate,
    announce,
    build,
    capture,
    inventory,
    next_release,
    promote,
    publish,
)
from pixledger.queries import all_queries
from pixledger.schemas import (
    CHANGE_RECORDS_SCHEMA,
    READY_OUTBOX_SCHEMA,
    UPLOAD_ATTEMPTS_SCHEMA,
)
from pixledger.session import checkpoint, start_session
from pixledger.sources.buckets import Bucket, read_raw_files
from pixledger.sources.files import as_uri
from pixledger.sources.tables import Table
from pixledger.sources.topic import KafkaTopic
from pixledger.sources.version_log import FileLog, JdbcLog, VersionLog
from pixledger.streaming.changes import annotate_announced_folders, entries_table
from pixledger.streaming.runner import run_available_now

logger = logging.getLogger("pixledger")

_PLANNERS = {
    "exact": stratified_split,
    "permutation": partial(permutation_split, order="listing_position"),
    "hashed": hashed_split,
}

_LOCATION_HELP = {
    "raw": "folder that holds raw_data/good and raw_data/defective",
    "staging": "root of the staging bucket",
    "serving": "root of the serving bucket",
    "log": "folder of the version log, or a jdbc: URL",
    "outbox": "folder of the outbox table",
    "topic": "folder of the change topic's table, or kafka://<servers>[/<topic>]",
    "attempts": "folder of the table of upload attempts",
    "inventory": "folder of the stores' inventory, which a job reads in place of listing its input",
    "state": "folder in which the job keeps how far it has got",
    "root": "folder under which all stores are kept",
    "data": "dataset folder with the Parquet tables",
    "output": "folder for what the query writes, and for its result",
}


def _serving_bucket(spark: SparkSession, args: argparse.Namespace) -> Bucket:
    return Bucket(spark, args.bucket_name, args.serving)


def _staging_bucket(spark: SparkSession, args: argparse.Namespace) -> Bucket:
    return Bucket(spark, STAGING, args.staging)


def _load_inventory(
    spark: SparkSession, args: argparse.Namespace, store: str
) -> DataFrame | None:
    return (
        inventory.read_inventory(spark, args.inventory, store)
        if args.inventory
        else None
    )


def _load_raw_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_raw_files(spark, args.raw, _load_inventory(spark, args, RAW))


def _open_version_log(spark: SparkSession, location: str) -> VersionLog:
    return (
        JdbcLog(spark, location, LOG_TABLE)
        if location.startswith("jdbc:")
        else FileLog(spark, location)
    )


def _open_change_topic(spark: SparkSession, location: str) -> KafkaTopic | Table:
    if location.startswith("kafka://"):
        servers, _, topic_name = location.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, topic_name or CHANGE_TOPIC)
    return Table(spark, location, CHANGE_RECORDS_SCHEMA)


def _build_stores(spark: SparkSession, args: argparse.Namespace) -> promote.Stores:
    outbox = Table(spark, args.outbox, READY_OUTBOX_SCHEMA)
    topic = args.topic and _open_change_topic(spark, args.topic)
    staging = replace(
        _staging_bucket(spark, args), inventory=_load_inventory(spark, args, STAGING)
    )
    return promote.Stores(
        staging,
        _serving_bucket(spark, args),
        _open_version_log(spark, args.log),
        outbox,
        topic,
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cut a release from the raw class directories and upload it to staging."""
    if args.inventory and args.split == "permutation":
        raise ReleaseError(
            "the permutation split needs the order of a listing, which an inventory does not keep"
        )
    raw_files = _load_raw_files(spark, args)
    planner = _PLANNERS[args.split]
    images = filter_raw_images(raw_files)
    if args.plan:
        plan = build.extend_split_plan(
            build.plan_table(spark, args.plan), images, planner=planner
        )
    else:
        plan = checkpoint(planner(images))
    report = build.build_release(
        raw_files,
        _staging_bucket(spark, args),
        args.release,
        plan=plan,
        strict=args.strict,
    )
    if args.attempts:
        build.record_attempts(
            Table(spark, args.attempts, UPLOAD_ATTEMPTS_SCHEMA), report
        )
    return report.groupBy("status").count()


def _build_next_release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the next release: a served one with its splits unchanged, and the raw images that it lacks."""
    stores = (
        _load_raw_files(spark, args),
        _serving_bucket(spark, args),
        _staging_bucket(spark, args),
        _open_version_log(spark, args.log).read(),
    )
    release = next_release.build_next_release(
        *stores, base_path=args.base, version=args.version
    )
    return release.images.groupBy("version", "origin", "split", "ok").count()


def _build_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List every key of the given stores into an inventory."""
    roots = {
        name: root for name in (RAW, STAGING, SERVING) if (root := getattr(args, name))
    }
    if not roots:
        raise ReleaseError("give the root of at least one store")
    return (
        inventory.take_inventory(spark, roots, args.inventory).groupBy("store").count()
    )


def _capture_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the version log's rows on the change topic: all at first, and afterwards the new ones."""
    capture.capture_new_rows(
        _open_version_log(spark, args.log),
        _open_change_topic(spark, args.topic),
        args.state,
    )


def _retry_failed_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upload again each key whose last recorded attempt failed."""
    attempts = Table(spark, args.attempts, UPLOAD_ATTEMPTS_SCHEMA)
    report = build.retry_failed_uploads(
        attempts, read_raw_files(spark, args.raw), _staging_bucket(spark, args)
    )
    return report.groupBy("status").count()


def _init_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start an empty version log in files."""
    FileLog(spark, args.log).create()


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Copy, annotate, log and announce the newest staged release if it is new."""
    job = (
        promote.resume_promotion
        if args.resume
        else partial(promote.promote_release, verify=args.verify)
    )
    promotion = job(_build_stores(spark, args), strict=args.strict)
    if promotion is None:
        logger.info("no staged release is ahead of the version log")
        return None
    return promotion.log_rows


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Promote skipped releases, then log, annotate and announce whatever lacks it."""
    stores = _build_stores(spark, args)
    promote.promote_skipped_releases(stores)
    announce.append_version_log(stores.log, stores.serving.objects())
    if stores.topic is not None:
        announce.resend_missed_changes(stores.log.read(), stores.topic)
    annotate.backfill_annotations(stores.serving, stores.log.read(), args.strict)
    return announce.announce_logged_versions(stores.log.read(), stores.outbox)


def _annotate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the train and test documents of one served release, or of all."""
    serving = replace(
        _serving_bucket(spark, args), inventory=_load_inventory(spark, args, SERVING)
    )
    if args.all:
        entries = annotate.annotate_all_releases(serving, args.strict).dropna(
            subset="FilePath"
        )
    elif args.topic:
        entries = annotate.annotate_announced_version(
            _open_change_topic(spark, args.topic).read(), serving, args.strict
        )
    else:
        entries = annotate.annotate_version(serving, args.version, args.strict)
    return entries.groupBy("folder", "type").count()


def _consume_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Annotate every version that the change topic has announced since the last run."""
    state_uri = as_uri(args.state)
    records = _open_change_topic(spark, args.topic).stream()
    entries = entries_table(spark, f"{state_uri}/entries")
    writer = annotate_announced_folders(
        records, _serving_bucket(spark, args), entries, f"{state_uri}/checkpoint"
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build, promote, annotate and announce all releases in turn."""
    stores = promote.Stores.create_under(spark, args.root)
    publish.publish_all_releases(
        read_raw_files(spark, args.raw), stores, f"{args.root}/split_cuts"
    )
    return stores.log.read()


def _scan_raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the raw files that a build takes, and those it leaves out by reason."""
    return (
        classify_raw_files(read_raw_files(spark, args.raw))
        .groupBy("class", "verdict")
        .count()
    )


def _scan_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest log rows that repeat, skip or go back a version, or name none."""
    transitions = classify_version_transitions(
        _open_version_log(spark, args.log).read()
    )
    return transitions.filter("step NOT IN ('first', 'next')").orderBy(
        "id", ascending=False
    )


def _scan_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show served annotation documents that break a rule of the format."""
    validation_results = validate_annotations(
        document_texts(_serving_bucket(spark, args).objects())
    )
    return validation_results.filter(
        "NOT (parsed AND header_ok AND ordered AND incomplete + repeated + misfiled = 0)"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries over a dataset folder."""
    query = all_queries()[args.name]
    optional_kwargs = {"output_dir": args.output, "run_time": None}
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        args.data,
        **{
            name: value
            for name, value in optional_kwargs.items()
            if name in query_params
        },
    )
    if args.output is None:
        return result
    return Table.like(result, f"{args.output}/results/{args.name}").replace(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixledger", description="Publish versioned releases of labelled images."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler,
        required: Sequence[str],
        optional: Sequence[str] = (),
        strict_help: str = "",
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in (*required, *optional):
            subparser.add_argument(
                f"--{location}",
                required=location in required,
                help=_LOCATION_HELP[location],
            )
        if "serving" in required:
            subparser.add_argument(
                "--bucket-name",
                default=SERVING,
                help="what annotations call the serving bucket",
            )
        if strict_help:
            subparser.add_argument(
                "--strict", action="store_true", help=f"fail on {strict_help}"
            )
        return subparser

    build_parser = add_command(
        "build",
        _build,
        ["raw", "staging"],
        ["attempts", "inventory"],
        strict_help="bad or colliding names",
    )
    build_parser.add_argument("release", type=int, choices=DEFAULT_SPLIT.releases)
    build_parser.add_argument(
        "--split",
        choices=_PLANNERS,
        default="exact",
        help="how slices and splits are chosen",
    )
    build_parser.add_argument(
        "--plan",
        help="folder of a saved plan to extend, so that no planned file ever moves",
    )

    build_next_parser = add_command(
        "build-next",
        _build_next_release,
        ["raw", "staging", "serving", "log"],
        ["inventory"],
    )
    build_next_parser.add_argument(
        "--base",
        help="path of the served release to go on from, by default the one logged last",
    )
    build_next_parser.add_argument(
        "--version",
        type=int,
        help="number of the new release, by default the next free one",
    )

    add_command("inventory", _build_inventory, ["inventory"], [RAW, STAGING, SERVING])
    add_command("capture", _capture_changes, ["log", "topic", "state"])
    add_command("retry", _retry_failed_uploads, ["raw", "staging", "attempts"])
    add_command("init-log", _init_log, ["log"])

    stores = ["staging", "serving", "log", "outbox"]
    promote_parser = add_command(
        "promote",
        _promote,
        stores,
        ["topic", "inventory"],
        strict_help="unreadable images",
    )
    mode_group = promote_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--resume", action="store_true", help="copy only what is missing or different"
    )
    mode_group.add_argument(
        "--verify", action="store_true", help="read every copy back and compare its MD5"
    )
    add_command(
        "catch-up",
        _backfill,
        stores,
        ["topic", "inventory"],
        strict_help="unreadable images",
    )

    annotate_parser = add_command(
        "annotate",
        _annotate,
        ["serving"],
        ["inventory"],
        strict_help="unreadable images",
    )
    target_group = annotate_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--version", help="path of the release, such as version_3/"
    )
    target_group.add_argument(
        "--topic", help=f"take the version announced last: {_LOCATION_HELP['topic']}"
    )
    target_group.add_argument(
        "--all", action="store_true", help="annotate every release"
    )

    follow_parser = add_command(
        "follow", _consume_changes, ["topic", "serving", "state"]
    )
    follow_parser.add_argument(
        "--every",
        help="keep running and look for events at this interval, such as '1 minute'",
    )

    add_command("publish", _publish, ["raw", "root"])
    add_command("scan-raw", _scan_raw, ["raw"])
    add_command("scan-log", _scan_log, ["log"])
    add_command("scan-documents", _scan_documents, ["serving"])
    add_command("query", _run_query, ["data"], ["output"]).add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its report, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        report = args.run(SparkSession.getActiveSession() or start_session(), args)
    except ReleaseError as error:
        logger.error("%s", error)
        return 1
    if report is not None:
        report.show(truncate=80)
    return 0
