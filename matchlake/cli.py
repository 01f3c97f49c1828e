"""Change-data and match analytics on Spark. Pass cluster settings through spark-submit."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.files import Folder
from matchlake.jobs import JOBS
from matchlake.operators.path_spec import reshape
from matchlake.plans.day_table import build_day_rows_from_raw
from matchlake.plans.dictionaries import deploy_pulls
from matchlake.plans.serving_upkeep import backfill
from matchlake.schemas import INPUT_TABLES, SERVING_ROW, SOURCE_ROW
from matchlake.session import build_session
from matchlake.sinks.database import (
    FILE_BYTES_PER_BATCH,
    MESSAGES_PER_BATCH,
    DatabaseTable,
    PlainDatabaseTable,
)
from matchlake.sinks.keyed_table import open_table
from matchlake.sources.database import Database
from matchlake.sources.dictionaries import HEROES, ITEMS
from matchlake.sources.documents import messages_to_documents, read_landing_folder
from matchlake.sources.samples import infer_payload_schema, get_or_create_schema
from matchlake.sources.tables import stream_parquet
from matchlake.sources.topic import START_POSITIONS, FileTopic, KafkaTopic
from matchlake.streaming.archive import ArchiveJob
from matchlake.streaming.assembly import MatchAssembly
from matchlake.streaming.capture_check import CaptureCheck, union_fetches_and_messages
from matchlake.streaming.dashboard import DashboardJob
from matchlake.streaming.day_feed import DayFeed
from matchlake.streaming.job import DEFAULT_INTERVAL, StreamJob
from matchlake.streaming.landing import LandingFeed
from matchlake.streaming.quarantine import QuarantineJob
from matchlake.streaming.redelivery import AppendOnceJob, RedeliveryFilter
from matchlake.streaming.sampled_serving import (
    SampledServingJob,
    build_sampled_serving_schema,
)
from matchlake.streaming.serving import LogOrderServingJob, ServingJob, ServingTargets
from matchlake.streaming.sessions import PlayerSessions
from matchlake.streaming.standings import HeroStandings
from matchlake.streaming.trending import TrendingHeroes
from matchlake.streaming.volume import HourlyVolume

PASSWORD_VARIABLE = "MATCHLAKE_JDBC_PASSWORD"

# The streaming jobs that need nothing but the topic, and those that need the dictionaries too.
STREAMING_JOBS = {
    "archive": ArchiveJob,
    "assembly": MatchAssembly,
    "redelivery": RedeliveryFilter,
    "sessions": PlayerSessions,
    "standings": HeroStandings,
    "trending": TrendingHeroes,
    "volume": HourlyVolume,
}
DICTIONARY_STREAMING_JOBS = {
    "dashboard": DashboardJob,
    "days": DayFeed,
    "quarantine": QuarantineJob,
}

# The types of job parameter that --set can fill, and how each is read from text.
PARAMETER_PARSERS = {int: int, datetime: datetime.fromisoformat}


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = JOBS[args.job]
    arguments = _parse_job_arguments(job, args.set)
    if args.out:
        if "out_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} keeps no tables; use --save for its result")
        arguments["out_dir"] = args.out
    _save_or_show(job(spark, args.data, **arguments), args)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Stream the change topic into the keyed and the append-only table, and any dashboard."""
    kind = LogOrderServingJob if args.log_order else ServingJob
    row = SERVING_ROW
    if payload := get_or_create_schema(
        Folder(spark, args.out), lambda: _resolve_payload_schema(args)
    ):
        if args.log_order:
            raise SystemExit("--log-order cannot be used with a sampled schema")
        kind = partial(SampledServingJob, payload=payload)
        row = build_sampled_serving_schema(payload)
    targets = ServingTargets(
        keyed=args.keyed,
        appended=_database_table(spark, args, row),
        checkpoint=args.checkpoint,
        keyed_partitions=args.partition_by,
        panels=f"{args.out}/panels" if args.dashboard else None,
    )
    job = kind(
        spark,
        args.out,
        args.dictionaries,
        targets,
        last_batch_wins=args.last_batch_wins,
    )
    if args.backfill:
        job.backfill(spark.read.parquet(args.backfill))
    if args.replay_rejected:
        job.replay_rejected()
    _run_streaming_job(job, _read_topic_stream(job, args), args)


def append_once(spark: SparkSession, args: Namespace) -> None:
    """Stream the change topic into an append-only table, leaving out redelivered changes."""
    target = _database_table(spark, args, SERVING_ROW)
    job = AppendOnceJob(spark, args.out, args.dictionaries, target)
    _run_streaming_job(job, _read_topic_stream(job, args), args)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep one live view of the change topic current; 'days' follows a topic of documents."""
    if args.view in STREAMING_JOBS:
        job = STREAMING_JOBS[args.view](spark, args.out)
    elif args.dictionaries:
        job = DICTIONARY_STREAMING_JOBS[args.view](spark, args.out, args.dictionaries)
    else:
        raise SystemExit(f"{args.view} needs --dictionaries")
    messages = _read_topic_stream(job, args)
    _run_streaming_job(
        job, messages_to_documents(messages) if args.view == "days" else messages, args
    )


def check_capture(spark: SparkSession, args: Namespace) -> None:
    """Watch for fetched matches whose rows do not reach the topic within ten minutes."""
    job = CaptureCheck(spark, args.out)
    documents = _read_document_stream(spark, args)
    _run_streaming_job(
        job, union_fetches_and_messages(documents, _read_topic_stream(job, args)), args
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Append the player rows of match documents to the source table as they arrive."""
    job = LandingFeed(spark, args.out, _database_table(spark, args, SOURCE_ROW))
    _run_streaming_job(
        job, _read_document_stream(spark, args, **_source_options(args)), args
    )


def backfill_database(spark: SparkSession, args: Namespace) -> None:
    """Serve the rows that the source database holds, as the streaming job would have."""
    if not args.jdbc_url:
        raise SystemExit("backfill-database needs --jdbc-url")
    source = _database(args).read(
        spark, args.jdbc_table, SOURCE_ROW, split_by="match_id"
    )
    backfill(source, args.dictionaries, args.out)


def feed_days(spark: SparkSession, args: Namespace) -> None:
    """Stream match documents into the day table."""
    job = DayFeed(spark, args.out, args.dictionaries)
    _run_streaming_job(job, _read_document_stream(spark, args), args)


def day_rows(spark: SparkSession, args: Namespace) -> None:
    """Turn raw match and dictionary documents into named player rows."""
    _save_or_show(
        build_day_rows_from_raw(_read_documents(spark, args), _read_pulls(spark, args)),
        args,
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Make a folder for --dictionaries from raw dictionary documents."""
    deploy_pulls(_read_pulls(spark, args), args.out, args.previous)


def apply_spec(spark: SparkSession, args: Namespace) -> None:
    """Reshape match documents by a JSON file that maps columns to paths."""
    spec = json.loads(Path(args.spec).read_text())
    _save_or_show(
        reshape(_read_documents(spark, args), "body", spec, ["fetch_id"]), args
    )


def read(spark: SparkSession, args: Namespace) -> None:
    """Read a table that a job keeps, as it is or as it was."""
    _save_or_show(open_table(spark, args.table).read(args.version), args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table, whose job is stopped, as one folder; list the folders it no longer needs."""
    table = open_table(spark, args.table)
    table.compact()
    print(*table.retired_folders(table.version), sep="\n")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matchlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *option_sets: Callable) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(action=action)
        for add_to in option_sets:
            add_to(options)
        return options

    commands.add_parser("list", help="List the jobs for 'run'.").set_defaults(
        action=None
    )

    options = command(run, _result_options)
    options.add_argument("job", choices=JOBS, metavar="JOB")
    options.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    options.add_argument(
        "--out", help="folder for the job's tables (default: scratch space)"
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    options = command(
        serve, _topic_options, _dictionary_option, _stream_options, _target_options
    )
    options.add_argument(
        "--keyed", help="folder of the keyed table (default: OUT/keyed)"
    )
    options.add_argument(
        "--checkpoint", help="checkpoint folder (default: OUT/checkpoint)"
    )
    options.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    options.add_argument(
        "--last-batch-wins", action="store_true", help="even with an older start"
    )
    options.add_argument(
        "--backfill", metavar="EXPORT", help="Parquet rows for the keyed table"
    )
    options.add_argument(
        "--replay-rejected", action="store_true", help="retry unknown heroes"
    )
    options.add_argument(
        "--dashboard", action="store_true", help="keep panels in OUT/panels"
    )
    schema = options.add_mutually_exclusive_group()
    schema.add_argument(
        "--log-order", action="store_true", help="settle ties by log position"
    )
    schema.add_argument(
        "--sample", help="a message, as a JSON file, to take the schema from"
    )
    schema.add_argument("--schema", help="a payload schema that another run has saved")

    options = command(follow, _topic_options, _stream_options)
    options.add_argument(
        "view", choices=sorted(STREAMING_JOBS | DICTIONARY_STREAMING_JOBS)
    )
    options.add_argument("--dictionaries", help="folder of the two catalogs")

    options = command(deploy, _pull_options, _out_option)
    options.add_argument(
        "--previous", help="earlier catalogs, whose retired ids are kept"
    )

    options = command(read, _result_options)
    options.add_argument("table", metavar="TABLE")
    options.add_argument("--version", type=int, help="default: the newest")

    command(compact).add_argument("table", metavar="TABLE")
    command(
        append_once,
        _topic_options,
        _dictionary_option,
        _stream_options,
        _target_options,
    )
    command(feed_days, _document_options, _dictionary_option, _stream_options)
    command(check_capture, _topic_options, _document_options, _stream_options)
    command(land, _document_options, _stream_options, _target_options)
    command(backfill_database, _database_options, _dictionary_option, _out_option)
    command(day_rows, _document_options, _pull_options, _result_options)
    command(apply_spec, _document_options, _result_options).add_argument(
        "spec", metavar="SPEC"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.action:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("matchlake").setLevel(logging.INFO)
        args.action(SparkSession.getActiveSession() or build_session(), args)
    else:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")


def _out_option(options: ArgumentParser) -> None:
    options.add_argument("--out", required=True, help="folder for the job's tables")


def _dictionary_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--dictionaries", required=True, help="folder of the two catalogs"
    )


def _result_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--save", help="new Parquet folder for the result (default: show some)"
    )


def _stream_options(options: ArgumentParser) -> None:
    _out_option(options)
    options.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    options.add_argument(
        "--once", action="store_true", help="stop after what has arrived"
    )


def _topic_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="Kafka topic, or Parquet file or folder"
    )
    options.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the topic"
    )
    options.add_argument("--start", choices=START_POSITIONS, default="latest")
    options.add_argument(
        "--source-option", action="append", default=[], metavar="NAME=VALUE"
    )


def _document_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--landing", help="folder with one JSON file per match document"
    )
    source.add_argument("--documents", help="Parquet table of kept responses")


def _pull_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--heroes", required=True, help="hero dictionary: JSON file or folder"
    )
    options.add_argument(
        "--items", required=True, help="item dictionary: JSON file or folder"
    )


def _database_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--jdbc-url", help=f"the database; its password is ${PASSWORD_VARIABLE}"
    )
    options.add_argument(
        "--jdbc-table", default="match_data", help="default: %(default)s"
    )
    options.add_argument(
        "--jdbc-option", action="append", default=[], metavar="NAME=VALUE"
    )


def _target_options(options: ArgumentParser) -> None:
    _database_options(options)
    how = options.add_mutually_exclusive_group()
    how.add_argument(
        "--jdbc-work-schema", help="for staging (default: that of the table)"
    )
    how.add_argument(
        "--jdbc-plain", action="store_true", help="only insert; rows may come twice"
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return {name: value for name, _, value in (pair.partition("=") for pair in pairs)}


def _parse_job_arguments(job: Callable, pairs: Sequence[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as values of the types that ``job`` declares for those names."""
    readers = {
        name: PARAMETER_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.annotation in PARAMETER_PARSERS
    }
    arguments = {}
    for name, text in _parse_key_value_pairs(pairs).items():
        if name not in readers:
            raise SystemExit(
                f"{job.__name__} takes {', '.join(readers) or 'nothing'}, not {name}"
            )
        try:
            arguments[name] = readers[name](text)
        except ValueError as fault:
            raise SystemExit(f"{name}: {fault}") from None
    return arguments


def _resolve_payload_schema(args: Namespace) -> StructType | None:
    if args.schema:
        return StructType.fromJson(json.loads(Path(args.schema).read_text()))
    return infer_payload_schema(Path(args.sample).read_bytes() if args.sample else None)


def _source_options(args: Namespace, *, from_kafka: bool = False) -> dict[str, str]:
    """The given options of the source. Unless they size the batches, a database gets small ones."""
    given = _parse_key_value_pairs(getattr(args, "source_option", ()))
    if not getattr(args, "jdbc_url", None) or any(
        "pertrigger" in name.lower() for name in given
    ):
        return given
    if from_kafka:
        return {**given, "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH)}
    return {**given, "maxBytesPerTrigger": str(FILE_BYTES_PER_BATCH)}


def _read_topic_stream(job: StreamJob, args: Namespace) -> DataFrame:
    if args.kafka:
        topic = KafkaTopic(
            args.kafka, args.topic, _source_options(args, from_kafka=True)
        )
    else:
        topic = FileTopic(args.topic, _source_options(args))
    return topic.stream(job.spark, job.checkpoint, args.start)


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.landing:
        return read_landing_folder(spark, args.landing)
    return spark.read.schema(INPUT_TABLES["match_documents"]).parquet(args.documents)


def _read_document_stream(
    spark: SparkSession, args: Namespace, **options: str
) -> DataFrame:
    if args.landing:
        return read_landing_folder(spark, args.landing, as_stream=True, **options)
    return stream_parquet(
        spark, args.documents, INPUT_TABLES["match_documents"], options
    )


def _read_pulls(spark: SparkSession, args: Namespace) -> DataFrame:
    return HEROES.read_pulls(spark, args.heroes).unionByName(
        ITEMS.read_pulls(spark, args.items)
    )


def _database(args: Namespace) -> Database:
    options = _parse_key_value_pairs(args.jdbc_option)
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(args.jdbc_url, options)


def _database_table(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DatabaseTable | None:
    if not args.jdbc_url:
        return None
    kind = PlainDatabaseTable if args.jdbc_plain else DatabaseTable
    return kind(
        spark,
        _database(args),
        args.jdbc_table,
        schema,
        work_schema=args.jdbc_work_schema,
    )


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    if args.once:
        job.catch_up(stream)
    else:
        job.start(stream, args.interval).awaitTermination()


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
