"""Run clickloom's jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.commerce import tasks
from clickloom.jobs.directory import LINES, STREAMING_JOBS, discover_queries
from clickloom.jobs.logs import access_log
from clickloom.jobs.ml import ensemble, samples
from clickloom.jobs.ml.models import load_model
from clickloom.jobs.ml.recommender import Recommender, parse_ratings, train_recommender
from clickloom.jobs.risk.logins import export_ip_changes
from clickloom.jobs.sensors import exports
from clickloom.jobs.words.counts import count_corpus
from clickloom.session import build_session
from clickloom.sources.database import Database
from clickloom.sources.files import read_lines
from clickloom.sources.reports import DatabaseReports, FolderReports
from clickloom.sources.streams import FORMATS, open_lines, open_log
from clickloom.sources.tables import SCHEMAS, read_tables
from clickloom.sources.topics import FolderTopic, open_topic, stream_partitions
from clickloom.streaming.archive import MAX_PER_PARTITION, start_archive
from clickloom.streaming.documents import FolderIndex
from clickloom.streaming.job import DEFAULT_DELAY, StreamJob
from clickloom.streaming.upserts import DatabaseTarget, KeyedTarget, ParquetTarget

logger = logging.getLogger("clickloom")

# Maps each commerce task name to its function and input tables.
TASKS = {
    "sessions": (tasks.run_session_task, ["visit_actions", "user_info"]),
    "conversion": (tasks.run_conversion_task, ["visit_actions"]),
    "areas": (tasks.run_area_task, ["visit_actions", "product_info"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error))


def _list(arguments: argparse.Namespace) -> None:
    """List the queries that run on stored tables."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query on a folder of stored tables."""
    _write_or_show(
        discover_queries()[arguments.query](_get_spark(), arguments.data),
        arguments.output,
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    start_job, tables = STREAMING_JOBS[arguments.job]
    if len(arguments.source) != len(tables):
        raise ValueError(
            f"{arguments.job} needs one source for each of: {', '.join(tables)}"
        )
    options = _build_job_options(start_job, len(tables), dict(arguments.set))
    spark = _get_spark()
    streams = [
        open_lines(spark, uri) if table == LINES else _open_log(arguments, uri, table)
        for uri, table in zip(arguments.source, tables)
    ]
    job = StreamJob(
        spark, arguments.folder, delay=arguments.delay, interval=arguments.interval
    )
    if arguments.final:
        dropped_count = job.run_to_end(lambda: start_job(job, *streams, **options))
    elif job.clock.is_closed():
        raise ValueError(
            f"the job in {job.folder} was ended with --final and takes no more events"
        )
    else:
        dropped_count = job.run(lambda: start_job(job, *streams, **options))
    if dropped_count:
        logger.warning(
            "at least %d events came too late and were dropped", dropped_count
        )


def _build_job_options(
    start_job: Callable, num_inputs: int, options: dict[str, object]
) -> dict[str, object]:
    """Build and validate a job's keyword arguments. ``size`` and ``slide`` override its default windows."""
    defaults = {
        param.name: param.default
        for param in list(inspect.signature(start_job).parameters.values())[
            1 + num_inputs :
        ]
    }
    if "windows" in defaults:
        window_overrides = {
            name: options.pop(name) for name in ("size", "slide") if name in options
        }
        options["windows"] = replace(defaults["windows"], **window_overrides)
    if unknown := sorted(options.keys() - defaults.keys()):
        raise ValueError(f"the job has no parameter {', '.join(unknown)}")
    if missing := [
        name
        for name, value in (defaults | options).items()
        if value is inspect.Parameter.empty
    ]:
        raise ValueError(f"the job needs a value for {', '.join(missing)}")
    return options


def _run_upsert(arguments: argparse.Namespace) -> None:
    """Upsert each sensor's latest reading into a Parquet folder or a SQL database."""
    readings = _open_log(arguments, arguments.source, "sensor_readings")
    exports.start_latest_readings(
        _create_stream_job(arguments),
        readings,
        _create_latest_readings_target(arguments),
    ).awaitTermination()


def _run_deliver(arguments: argparse.Namespace) -> None:
    """Stream sensor text files in arrival order to any combination of index, topic and latest-readings sinks."""
    exports.start_file_delivery(
        _create_stream_job(arguments),
        arguments.source,
        open_writer=arguments.index
        and FolderIndex(_get_spark(), arguments.index).open_writer,
        topic=arguments.topic and open_topic(arguments.topic),
        latest=arguments.latest and _create_latest_readings_target(arguments),
    ).awaitTermination()


def _run_relay(arguments: argparse.Namespace) -> None:
    """Publish valid sensor messages from one topic to another as JSON records."""
    source, sink = (
        open_topic(uri, arguments.segment_size)
        for uri in (arguments.source, arguments.sink)
    )
    exports.start_relay(
        _create_stream_job(arguments),
        source,
        sink,
        arguments.start_offset,
        arguments.rate,
    ).awaitTermination()


def _run_archive(arguments: argparse.Namespace) -> None:
    """Archive partitioned topics and log the offsets of each batch written."""
    start_offsets = {
        (topic, int(partition)): offset
        for topic, offsets in arguments.start_offsets.items()
        for partition, offset in offsets.items()
    }
    messages = stream_partitions(_get_spark(), arguments.source, arguments.topics)
    start_archive(
        _create_stream_job(arguments), messages, start_offsets, arguments.rate
    ).awaitTermination()


def _run_train(arguments: argparse.Namespace) -> None:
    """Train a model and save it."""
    spark = _get_spark()
    if arguments.kind == "ratings":
        train_recommender(parse_ratings(read_lines(spark, arguments.input))).save(
            arguments.model
        )
    else:
        labelled = samples.filter_labelled(
            samples.prepare_valid_samples(_read_points(arguments.input))
        )
        ensemble.train_ensemble(labelled).save(spark, arguments.model)


def _score(arguments: argparse.Namespace) -> None:
    """Score a table of samples with a saved ensemble."""
    points = _read_points(arguments.input)
    _write_or_show(
        ensemble.score_points(load_model(arguments.model), points, arguments.threshold),
        arguments.output,
    )


def _run_recommend(arguments: argparse.Namespace) -> None:
    """Recommend the top unrated products for each user with a saved rating model."""
    ratings = parse_ratings(read_lines(_get_spark(), arguments.input))
    _write_or_show(
        Recommender.load(_get_spark(), arguments.model).recommend(
            ratings, arguments.places
        ),
        arguments.output,
    )


def _run_task(arguments: argparse.Namespace) -> None:
    """Run a commerce task, append its reports and print its id."""
    task_fn, tables = TASKS[arguments.task]
    spark = _get_spark()
    if arguments.reports.startswith("jdbc:"):
        store = DatabaseReports(Database(spark, arguments.reports))
    else:
        store = FolderReports(spark, arguments.reports)
    print(
        task_fn(
            arguments.parameters, *read_tables(spark, arguments.data, *tables), store
        )
    )


def _run_clean_access_log(arguments: argparse.Namespace) -> None:
    """Parse raw access logs into a typed table partitioned by day, overwriting existing output."""
    access_log.write_clean_log(
        read_lines(_get_spark(), arguments.input), arguments.output, arguments.domain
    )


def _run_top_videos(arguments: argparse.Namespace) -> None:
    """Rank the videos in a cleaned access log."""
    log = access_log.read_clean_log(_get_spark(), arguments.input, arguments.day)
    rank_fn = (
        access_log.rank_content_by_city
        if arguments.by_city
        else access_log.rank_content_by_day
    )
    _write_or_show(rank_fn(log), arguments.output)


def _run_count_words(arguments: argparse.Namespace) -> None:
    """Write word counts for text files, sorted by descending frequency."""
    count_corpus(_get_spark(), arguments.input, arguments.output)


def _run_ip_changes(arguments: argparse.Namespace) -> None:
    """Export logins after which the user's IP address changed to CSV, overwriting existing output."""
    export_ip_changes(_get_spark(), arguments.input, arguments.output)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_stream_job(arguments: argparse.Namespace) -> StreamJob:
    return StreamJob(_get_spark(), arguments.folder, interval=arguments.interval)


def _open_log(arguments: argparse.Namespace, uri: str, table: str) -> DataFrame:
    return open_log(_get_spark(), uri, table, arguments.format, arguments.numbered)


def _create_latest_readings_target(arguments: argparse.Namespace) -> KeyedTarget:
    if arguments.latest.startswith("jdbc:"):
        return DatabaseTarget(
            Database(_get_spark(), arguments.latest),
            arguments.table,
            arguments.column_types,
        )
    return ParquetTarget(
        _get_spark(), arguments.latest, SCHEMAS["sensor_readings"], "sensor_id"
    )


def _read_points(path: str) -> DataFrame:
    return _get_spark().read.schema(SCHEMAS["labeled_points"]).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for option, help_text in required_options.items():
            command_parser.add_argument(f"--{option}", required=True, help=help_text)
        return command_parser

    data_help = "the folder that holds the tables"
    output_help = (
        "a new folder for the result as Parquet; without it the first rows are shown"
    )
    add_command("list", _list)

    run = add_command("run", _run_query, data=data_help)
    run.add_argument(
        "query",
        choices=discover_queries(),
        metavar="QUERY",
        help="a name that 'list' gives",
    )
    run.add_argument("--output", help=output_help)

    folder_help = "where the job keeps its checkpoint and outputs"
    interval_help = "keep running, with a micro-batch every so many seconds"
    stream = add_command("stream", _run_stream, folder=folder_help)
    stream.add_argument(
        "job", choices=STREAMING_JOBS, metavar="JOB", help=", ".join(STREAMING_JOBS)
    )
    stream.add_argument(
        "--source",
        required=True,
        nargs="+",
        help="per input: a folder, kafka://servers/topic or socket://host:port",
    )
    stream.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_DELAY,
        help="seconds to wait for late events",
    )
    stream.add_argument(
        "--set",
        type=_parse_setting,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="such as size=3600 slide=300 places=3",
    )
    run_mode_group = stream.add_mutually_exclusive_group()
    run_mode_group.add_argument("--interval", type=int, help=interval_help)
    run_mode_group.add_argument(
        "--final",
        action="store_true",
        help="no more events will come: flush all open windows",
    )

    topic_help = "a folder or kafka://servers/topic"
    latest_help = "a folder or a JDBC address for the latest readings"
    upsert = add_command(
        "upsert",
        _run_upsert,
        source="as for 'stream'",
        latest=latest_help,
        folder=folder_help,
    )
    deliver = add_command(
        "deliver",
        _run_deliver,
        source="a folder of files with lines sensor_id,ts,temperature",
        folder=folder_help,
    )
    deliver.add_argument("--index", help="a folder for the documents")
    deliver.add_argument("--topic", help=topic_help)
    deliver.add_argument("--latest", help=latest_help)
    relay = add_command(
        "relay", _run_relay, source=topic_help, sink=topic_help, folder=folder_help
    )
    relay.add_argument("--start-offset", type=int, help="where the first run begins")
    relay.add_argument("--rate", type=int, help="the most messages per batch")
    relay.add_argument(
        "--segment-size",
        type=int,
        default=FolderTopic.segment_size,
        help="messages per file",
    )
    archive = add_command(
        "archive",
        _run_archive,
        source="a folder or kafka://servers",
        folder=folder_help,
    )
    archive.add_argument("--topics", nargs="+", default=[], help="all, unless named")
    archive.add_argument(
        "--start-offsets",
        type=json.loads,
        default={},
        help='such as {"web": {"0": 500}}',
    )
    archive.add_argument(
        "--rate",
        type=int,
        default=MAX_PER_PARTITION,
        help="the most per partition and delivery",
    )
    for subparser in (stream, upsert):
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="how the records are written",
        )
        subparser.add_argument(
            "--numbered", action="store_true", help="lines hold their own seq"
        )
    for subparser in (upsert, deliver):
        subparser.add_argument(
            "--table", default="latest_readings", help="the table's name in a database"
        )
        subparser.add_argument(
            "--column-types", help="for a new table, such as 'sensor_id varchar(200)'"
        )
    for subparser in (upsert, deliver, relay, archive):
        subparser.add_argument("--interval", type=int, help=interval_help)

    points_help = "a Parquet table of samples"
    ratings_help = "text files with lines user,product,rating"
    train = add_command(
        "train",
        _run_train,
        input=f"{points_help}, or {ratings_help}",
        model="a new folder",
    )
    train.add_argument("kind", choices=["ensemble", "ratings"])
    score = add_command(
        "score", _score, model="what 'train ensemble' saved", input=points_help
    )
    score.add_argument(
        "--threshold",
        type=float,
        default=ensemble.VOTE_THRESHOLD,
        help="a model votes up above this",
    )
    recommend = add_command(
        "recommend",
        _run_recommend,
        model="what 'train ratings' saved",
        input=ratings_help,
    )
    recommend.add_argument(
        "--places", type=int, default=10, help="the length of each list"
    )
    for subparser in (score, recommend):
        subparser.add_argument("--output", help=output_help)

    task = add_command(
        "task",
        _run_task,
        data=data_help,
        parameters="a JSON object",
        reports="a folder or a JDBC address",
    )
    task.add_argument("task", choices=TASKS)

    add_command(
        "clean-access-log",
        _run_clean_access_log,
        input="text files",
        output="a folder",
        domain="what urls start with",
    )
    videos = add_command(
        "top-videos", _run_top_videos, input="the output of clean-access-log"
    )
    videos.add_argument("--day", help="read only this day, written yyyyMMdd")
    videos.add_argument(
        "--by-city", action="store_true", help="give the first three of each city"
    )
    videos.add_argument("--output", help=output_help)

    add_command(
        "count-words", _run_count_words, input="text files", output="a new folder"
    )
    add_command(
        "ip-changes",
        _run_ip_changes,
        input="a pattern for CSV files of logins",
        output="a folder",
    )
    return parser
