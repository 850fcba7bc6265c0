"""Run a job or a named query.

A TOPIC is a folder or `kafka://host:port/name`. A TABLE is a folder or `jdbc:...#table_name`.
A database's credentials come from the environment variables CINDERWATCH_DB_USER and CINDERWATCH_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from cinderwatch import dashboards
from cinderwatch.batch import history, images, metrics, training
from cinderwatch.functions import clock
from cinderwatch.functions.boxes import MIN_SCORE
from cinderwatch.functions.risk import DEFAULT_RULE, RiskRule
from cinderwatch.models import Model
from cinderwatch.models.detectors import service_detector
from cinderwatch.models.http import http_model
from cinderwatch.operators.series import STEP_SECONDS
from cinderwatch.plans import get_query_registry
from cinderwatch.session import build_session
from cinderwatch.sources.catalog import SCHEMAS, STORED_READINGS_SCHEMA, read_table
from cinderwatch.sources.jdbc import JdbcTable
from cinderwatch.sources.kafka import KafkaTopic
from cinderwatch.sources.parquet_log import ParquetLog, file_topic
from cinderwatch.streaming import live_tables, message_jobs, ordered_jobs
from cinderwatch.streaming.runner import RunOptions, run_stream

_CREDENTIAL_ENV_VARS = {
    "user": "CINDERWATCH_DB_USER",
    "password": "CINDERWATCH_DB_PASSWORD",
}


def topic(address: str) -> KafkaTopic | ParquetLog:
    if address.startswith("kafka://"):
        servers, name = address.removeprefix("kafka://").split("/")
        return KafkaTopic(servers, name)
    return file_topic(address)


def table(address: str) -> JdbcTable | ParquetLog:
    if address.startswith("jdbc:"):
        credentials = {
            option: os.environ[name]
            for option, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        return JdbcTable(*address.rsplit("#", 1), properties=credentials)
    return ParquetLog(address, dated_by="received_at")


def settings_file(path: str) -> dict[str, str]:
    """The `name=value` lines of a file; blank lines and those that start with # are skipped."""
    lines = (
        line
        for line in map(str.strip, Path(path).read_text().splitlines())
        if line and line[0] != "#"
    )
    return {
        name.strip(): value.strip()
        for name, value in (line.split("=", 1) for line in lines)
    }


def _configure_connector(connector: object, args: argparse.Namespace) -> object:
    if isinstance(connector, KafkaTopic):
        return replace(connector, options=args.broker_settings)
    if isinstance(connector, JdbcTable):
        return replace(
            connector, properties=args.database_settings | connector.properties
        )
    return connector


def limits(text: str) -> RiskRule:
    temperature, humidity, smoke = map(float, text.split(","))
    return RiskRule(temperature, humidity, smoke)


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(args.checkpoint, args.follow_every, args.attempts)


def _build_model_client(args: argparse.Namespace) -> Model:
    return http_model(
        args.model_url, args.timeout_seconds, args.max_tasks, args.calls_per_task
    )


def _build_readings_log(args: argparse.Namespace) -> ParquetLog:
    return ParquetLog(args.readings, STORED_READINGS_SCHEMA)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write all of them to a new folder."""
    result = get_query_registry()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a table or topic that a job wrote."""
    read_table(spark, args.folder).show()


def _stamp(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add time and device id to uploads, and publish them as sensor messages."""
    uploads = ParquetLog(args.uploads, SCHEMAS["device_uploads"])
    message_jobs.stamp_uploads(
        spark,
        uploads,
        args.destination,
        ParquetLog(args.skipped),
        _build_run_options(args),
    )


def _drop_resends(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pass messages on, except those resent within ten minutes."""
    ordered_jobs.drop_resends(
        spark, args.source, args.destination, _build_run_options(args)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate messages, store the good ones and forward them."""
    outputs = args.table, args.forward, ParquetLog(args.quarantine)
    message_jobs.ingest(
        spark, args.source, *outputs, _build_run_options(args), args.drop_repeats
    )


def _score_rule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score every message with the risk rule."""
    message_jobs.score_by_rule(
        spark, args.source, args.destination, _build_run_options(args), args.limits
    )


def _score_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send abnormal messages to a model service."""
    message_jobs.score_by_model(
        spark,
        args.source,
        args.destination,
        _build_model_client(args),
        _build_run_options(args),
    )


def _confirm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log flagged rule results, and ask a model service to confirm them."""
    logs = ParquetLog(args.alert_log), ParquetLog(args.quarantine)
    message_jobs.confirm_risks(
        spark, args.source, *logs, _build_model_client(args), _build_run_options(args)
    )


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, rule scoring and confirmation as one stream."""
    quarantine = ParquetLog(args.quarantine)
    alert_log = ParquetLog(args.alert_log)
    outputs = message_jobs.AlertOutputs(args.table, quarantine, args.results, alert_log)
    message_jobs.raise_alerts(
        spark,
        args.source,
        outputs,
        _build_model_client(args),
        _build_run_options(args),
        args.limits,
    )


def _store_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the rule results and the model results into one table."""
    sources = args.rule_results, args.model_results
    live_tables.maintain_results(
        spark, *sources, args.output, ParquetLog(args.errors), _build_run_options(args)
    )


def _debounce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log each device's alarm as raised or cleared after three readings in a row."""
    ordered_jobs.debounce_alarms(
        spark,
        _build_readings_log(args),
        ParquetLog(args.alert_log),
        _build_run_options(args),
        rule=args.limits,
    )


def _watch_devices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of every device's newest reading and alert level."""
    live_tables.maintain_device_states(
        spark,
        _build_readings_log(args),
        args.output,
        _build_run_options(args),
        args.limits,
    )


def _watch_silences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of the devices' silences of more than two hours."""
    live_tables.maintain_reporting_gaps(
        spark, _build_readings_log(args), args.output, _build_run_options(args)
    )


def _watch_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of sliding ten-minute risk counts per location."""
    devices = read_table(spark, args.devices)
    live_tables.maintain_location_windows(
        spark,
        _build_readings_log(args),
        devices,
        args.output,
        _build_run_options(args),
        rule=args.limits,
    )


def _watch_sessions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table of each location's alarm sessions."""
    devices = read_table(spark, args.devices)
    live_tables.maintain_risk_sessions(
        spark,
        _build_readings_log(args),
        devices,
        args.output,
        _build_run_options(args),
        rule=args.limits,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the readings by date, without resent copies."""
    history.compact(read_table(spark, args.readings), args.output)


def _summarise_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the readings that are new since the last run to the hourly summaries."""
    new_files = _build_readings_log(args).read_stream(spark)
    position = RunOptions(f"{args.output}/_progress/position")
    run_stream(
        lambda: new_files,
        lambda readings, _: history.load_hourly_summaries(readings, args.output),
        position,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move compacted readings from before a cut-off to an archive, except those taken during a reported fire."""
    devices = read_table(spark, args.devices)
    incidents = read_table(spark, args.incidents)
    history.archive_expired(
        args.readings, args.output, args.cut_off, devices, incidents
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the fire model on the inspectors' verdicts, and report its held-out quality."""
    readings = read_table(spark, args.readings)
    verdicts = read_table(spark, args.verdicts)
    training.train_fire_model(readings, verdicts, args.model, args.report)


def _score_trained(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score abnormal messages with a model that `train` has saved."""
    message_jobs.score_by_saved_model(
        spark,
        args.source,
        ParquetLog(args.output),
        args.model,
        _build_run_options(args),
    )


def _load_images(spark: SparkSession, args: argparse.Namespace) -> None:
    """Gather a folder of .jpg files into a table."""
    images.load_image_folder(spark, args.pictures, args.output)


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send camera frames to a detector service, and write the labelled boxes."""
    frames = read_table(spark, args.frames)
    classes = read_table(spark, args.classes)
    images.detect(
        frames,
        service_detector(_build_model_client(args)),
        classes,
        args.output,
        args.problems,
        args.min_score,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a dashboard's panel data."""
    samples = read_table(spark, args.samples)
    panels = dashboards.DASHBOARDS_BY_NAME[args.name]
    metrics.refresh_dashboard(
        samples, panels, args.output, args.now, args.range_seconds, args.step_seconds
    )


def _build_parser() -> argparse.ArgumentParser:
    stream, model, rule, stores = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stream.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="holds the job's position"
    )
    stream.add_argument(
        "--follow-every",
        metavar="INTERVAL",
        help="keep running, for example '10 seconds'",
    )
    stream.add_argument("--attempts", type=int, default=RunOptions.attempts)
    from_file = {"type": settings_file, "default": {}, "metavar": "FILE"}
    stream.add_argument(
        "--broker-settings",
        **from_file,
        help="Spark's Kafka options, such as maxOffsetsPerTrigger",
    )
    model.add_argument("--model-url", required=True, metavar="URL")
    model.add_argument("--timeout-seconds", type=float, default=120.0)
    model.add_argument(
        "--max-tasks", type=int, default=8, help="tasks that call the service at once"
    )
    model.add_argument("--calls-per-task", type=int, default=4)
    rule.add_argument(
        "--limits",
        type=limits,
        default=DEFAULT_RULE,
        metavar="TEMPERATURE,HUMIDITY,SMOKE",
    )
    stores.add_argument("--table", required=True, type=table, metavar="TABLE")
    stores.add_argument(
        "--database-settings",
        **from_file,
        help="Spark's JDBC options, such as batchsize",
    )

    parser = argparse.ArgumentParser(prog="cinderwatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable, topics: str = "", folders: str = "", shared: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        for option in topics.split():
            added.add_argument(
                f"--{option}", required=True, type=topic, metavar="TOPIC"
            )
        for option in folders.split():
            added.add_argument(f"--{option}", required=True, metavar="FOLDER")
        added.set_defaults(run=run)
        return added

    query = command(_query)
    query.add_argument("name", choices=sorted(get_query_registry()), metavar="NAME")
    query.add_argument("data_dir", metavar="DATA_DIR")
    query.add_argument("--output", metavar="FOLDER")
    command(_show).add_argument("folder", metavar="FOLDER")
    command(_stamp, "destination", "uploads skipped", [stream])
    command(_drop_resends, "source destination", "", [stream])
    ingest = command(_ingest, "source forward", "quarantine", [stream, stores])
    ingest.add_argument(
        "--drop-repeats",
        action="store_true",
        help="ignore message ids that have come before",
    )
    command(_score_rule, "source destination", "", [stream, rule])
    command(_score_model, "source destination", "", [stream, model])
    command(_confirm, "source", "alert-log quarantine", [stream, model])
    command(
        _alerts, "source results", "alert-log quarantine", [stream, stores, model, rule]
    )
    command(_store_results, "rule-results model-results", "output errors", [stream])
    command(_debounce, "", "readings alert-log", [stream, rule])
    command(_watch_devices, "", "readings output", [stream, rule])
    command(_watch_silences, "", "readings output", [stream])
    command(_watch_windows, "", "readings devices output", [stream, rule])
    command(_watch_sessions, "", "readings devices output", [stream, rule])
    command(_compact, "", "readings output")
    command(_summarise_hours, "", "readings output")
    archive = command(_archive, "", "readings devices incidents output")
    archive.add_argument("--cut-off", required=True, type=datetime.fromisoformat)
    command(_train, "", "readings verdicts model report")
    command(_score_trained, "source", "model output", [stream])
    command(_load_images, "", "pictures output")
    detect = command(_detect, "", "frames classes output problems", [model])
    detect.add_argument("--min-score", type=float, default=MIN_SCORE)
    dashboard = command(_dashboard, "", "samples output")
    dashboard.add_argument("name", choices=list(dashboards.DASHBOARDS_BY_NAME))
    dashboard.add_argument(
        "--now", type=datetime.fromisoformat, help="by default the newest sample's time"
    )
    dashboard.add_argument("--range-seconds", type=int, default=clock.HOUR)
    dashboard.add_argument("--step-seconds", type=int, default=STEP_SECONDS)
    return parser


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """The arguments, with each topic and table as a connector that has its settings."""
    args = _build_parser().parse_args(argv)
    return argparse.Namespace(
        **{
            name: _configure_connector(value, args)
            for name, value in vars(args).items()
        }
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig()
    logging.getLogger("cinderwatch").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(), args)
