"""Command-line interface. Each command runs a full job or a single step for use by a scheduler."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import queries
from touchline.analytics.revisions import report_revisions
from touchline.functions.clock import Period
from touchline.inputs import Inputs
from touchline.learning.credit_model import CreditModel
from touchline.operators.journeys import build_journeys
from touchline.operators.ranges import DEFAULT_RANGE_HOURS
from touchline.operators.redistribution import with_redistribution
from touchline.operators.scoring import PhaseWeights, Scorer, score_journeys
from touchline.plans import (
    attribution,
    coded,
    corrections,
    credit_loads,
    reports,
    staging,
)
from touchline.plans.gap_filling import fill_credit_gaps
from touchline.plans.incremental import incremental_run
from touchline.plans.remote import RemoteScorer
from touchline.plans.retention import expire_inactive_users
from touchline.schemas import CREDITS, REDISTRIBUTION_RULES, REPORT, SESSIONS, TableSpec
from touchline.semantics import Semantics
from touchline.service.client import ScoringService, http_transport
from touchline.service.requests import RequestLimits
from touchline.session import build_session
from touchline.sources import sql
from touchline.sources.database import JdbcDatabase, SqliteFile
from touchline.sources.dataset import Dataset, scan_table
from touchline.sources.export import read_history
from touchline.sources.warehouse import Warehouse
from touchline.streaming.attribution import attribute_arriving_orders
from touchline.streaming.runner import Landing

# Read the access key from the environment to keep it out of process listings and shell history.
ACCESS_KEY_VARIABLE = "TOUCHLINE_ACCESS_KEY"

_OPTIONS = {
    "--data": {
        "help": "folder of <table>.parquet inputs; by default the staged tables"
    },
    "--warehouse": {"help": "folder or URI of the stored tables"},
    "--start": {"help": "start of the time range, in UTC"},
    "--end": {"help": "end of the time range, in UTC"},
    "--hours": {
        "type": int,
        "default": DEFAULT_RANGE_HOURS,
        "help": "width of a time range",
    },
    "--max-ranges": {"type": int, "help": "stop after this many ranges"},
    "--publish-to": {
        "help": "folder or URI for snapshots; by default inside the warehouse"
    },
    "--weights": {"type": float, "nargs": 3, "help": "three phase weights"},
    "--model": {"help": "path of a trained credit model"},
    "--service-url": {
        "help": f"score through this service, with the key in {ACCESS_KEY_VARIABLE}"
    },
    "--conversion-type": {"help": "the service's conversion type id"},
    "--credit-field": {
        "default": "credit",
        "help": "what the service calls a session's credit",
    },
    "--request-limits": {
        "type": int,
        "nargs": 2,
        "default": (),
        "help": "journeys and sessions",
    },
    "--redistribution": {
        "type": json.loads,
        "default": {},
        "help": "JSON to send to the service",
    },
    "--concurrency": {
        "type": int,
        "default": 8,
        "help": "requests to have in flight at once",
    },
    "--score-oversize": {
        "action": "store_true",
        "help": "score too long journeys on the cluster",
    },
    "--rules": {"help": "Parquet table of channels that pass their credit on"},
    "--cutoff": {"help": "a time in UTC"},
    "--mode": {"choices": ("append", "upsert", "replace"), "default": "upsert"},
    "--param": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "bind :NAME",
    },
    "--output": {
        "help": "write the result to this new Parquet folder and do not print it"
    },
    "database": {"help": "path of a SQLite file, or a jdbc: URL"},
    "landing": {"help": "folder into which Parquet files of orders are delivered"},
    "statement": {"help": "a SELECT statement"},
    "name": {"help": "name of a function in touchline.queries"},
}
_TABLE_OPTIONS = ("--data", "--warehouse")
_SERVICE_OPTIONS = (
    "--service-url",
    "--conversion-type",
    "--credit-field",
    "--redistribution",
)
_REQUEST_OPTIONS = ("--request-limits", "--concurrency", "--score-oversize")
_SCORING_OPTIONS = (
    "--weights",
    "--model",
    *_SERVICE_OPTIONS,
    *_REQUEST_OPTIONS,
    "--rules",
)


@dataclass(frozen=True)
class Invocation:
    """Parsed CLI options and the library objects built from them."""

    spark: SparkSession
    options: argparse.Namespace

    def require(self, option: str) -> str:
        value = getattr(self.options, option)
        if value is None:
            raise SystemExit(
                f"touchline {self.options.command}: --{option} is required"
            )
        return value

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.require("warehouse"))

    def warehouse_with(self, spec: TableSpec) -> Warehouse:
        """Return the warehouse, or exit if no upstream step has written the required table."""
        if not self.warehouse.table(spec).exists():
            raise SystemExit(
                f"touchline: {self.warehouse.root} has no table {spec.name}"
            )
        return self.warehouse

    @property
    def dataset(self) -> Dataset:
        return Dataset(self.spark, self.require("data"))

    @property
    def inputs(self) -> Inputs:
        use_staged = self.options.data is None and self.warehouse.sessions.days()
        return self.warehouse.inputs if use_staged else self.dataset.inputs

    def period(self, period_factory: Callable[[str, str], Period]) -> Period | None:
        if self.options.start is None and self.options.end is None:
            return None
        return period_factory(self.require("start"), self.require("end"))

    def scorer(self, semantics: Semantics = Semantics.SPEC) -> Scorer:
        options, scorer = self.options, score_journeys
        if options.weights:
            scorer = partial(score_journeys, weights=PhaseWeights(*options.weights))
        if options.model:
            scorer = CreditModel(options.model)
        if options.service_url:
            service = ScoringService(
                http_transport(options.service_url),
                os.environ.get(ACCESS_KEY_VARIABLE, ""),
                options.conversion_type,
                RequestLimits(*options.request_limits),
                options.redistribution,
                options.credit_field,
                options.concurrency,
            )
            fallback = scorer if options.score_oversize else None
            send_oversize = semantics is Semantics.CODED and fallback is None
            scorer = RemoteScorer(
                self.warehouse,
                service,
                semantics,
                fallback,
                send_oversize=send_oversize,
            )
        if options.rules is None:
            return scorer
        return with_redistribution(
            scorer, scan_table(self.spark, REDISTRIBUTION_RULES, options.rules)
        )

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(50, truncate=40)


def _run(call: Invocation) -> None:
    """Score all orders, or those from --start up to --end; store, export and publish the report."""
    period = call.period(Period.half_open)
    location = call.options.publish_to
    attribution.run_attribution(
        call.warehouse, call.inputs, period, scorer=call.scorer(), publish_to=location
    )


def _score(call: Invocation) -> None:
    """Score all orders and overwrite the credit table."""
    attribution.store_credits(call.warehouse, call.inputs, call.scorer())


def _report(call: Invocation) -> None:
    """Rebuild the report from the credit table and the inputs."""
    reports.store_report(call.warehouse_with(CREDITS), call.inputs)


def _export(call: Invocation) -> None:
    """Export the stored report as CSV."""
    reports.export_report(call.warehouse_with(REPORT))


def _publish(call: Invocation) -> None:
    """Publish a timestamped CSV snapshot of the stored report."""
    warehouse = call.warehouse_with(REPORT)
    reports.publish_snapshot(
        warehouse, warehouse.report.read(), call.options.publish_to
    )


def _incremental(call: Invocation) -> None:
    """Score the orders after the stored cursor and refresh the affected report partitions."""
    hours = call.options.hours
    max_ranges = call.options.max_ranges
    incremental_run(
        call.warehouse,
        call.inputs,
        hours=hours,
        max_ranges=max_ranges,
        scorer=call.scorer(),
    )


def _stream(call: Invocation) -> None:
    """Attribute the orders that have landed since the last run, then stop."""
    inputs = call.inputs
    orders = Landing(call.options.landing)
    attribute_arriving_orders(
        call.warehouse, orders, inputs.sessions, inputs.costs, call.scorer()
    )


def _run_coded(call: Invocation) -> None:
    """Process all sessions, or those from --start to --end, with coded semantics, then export."""
    scorer = call.scorer(Semantics.CODED)
    coded.attribute_coded(
        call.warehouse, call.inputs, call.period(Period.closed), scorer
    )
    reports.export_report(call.warehouse)


def _daily_coded(call: Invocation) -> None:
    """Process the next range with coded semantics. If given, --start resets the cursor first."""
    options = call.options
    scorer = call.scorer(Semantics.CODED)
    if options.start is not None:
        call.warehouse.cursor(coded.CURSOR).move(options.start)
    coded.daily_run(
        call.warehouse,
        call.inputs,
        hours=options.hours,
        scorer=scorer,
        publish_to=options.publish_to,
    )


def _catch_up_coded(call: Invocation) -> None:
    """Process all pending ranges in one pass with coded semantics."""
    hours = call.options.hours
    max_runs = call.options.max_ranges
    scorer = call.scorer(Semantics.CODED)
    coded.catch_up(
        call.warehouse, call.inputs, hours=hours, max_runs=max_runs, scorer=scorer
    )


def _stage(call: Invocation) -> None:
    """Stage the source files in the warehouse, partitioned by day."""
    staging.stage_sources(call.warehouse, call.dataset.inputs)


def _ingest(call: Invocation) -> None:
    """Ingest a database's source tables into the warehouse, partitioned by day."""
    source = call.options.database
    num_partitions = call.spark.sparkContext.defaultParallelism
    database = (
        JdbcDatabase(source)
        if source.startswith("jdbc:")
        else SqliteFile(source, num_partitions)
    )
    staging.ingest_database(call.warehouse, database)


def _apply_arrivals(call: Invocation) -> None:
    """Merge late and corrected rows into the staged tables; update credits and the report."""
    corrections.apply_arrivals(
        call.warehouse_with(SESSIONS), call.dataset.arrivals, call.scorer()
    )


def _load_responses(call: Invocation) -> None:
    """Load stored scoring responses into the credit table."""
    loaders = {
        "append": credit_loads.append_responses,
        "upsert": credit_loads.upsert_responses,
        "replace": credit_loads.replace_with_responses,
    }
    loaders[call.options.mode](
        call.warehouse, call.dataset.responses, call.options.credit_field
    )


def _train(call: Invocation) -> None:
    """Train a surrogate model on the scoring service's stored credits and save it."""
    dataset = call.dataset
    journeys = build_journeys(dataset.sessions, dataset.conversions)
    CreditModel.train(journeys, dataset.credits, call.require("model"))


def _fill_gaps(call: Invocation) -> None:
    """Impute credits for orders the service has not scored, training on orders before --cutoff."""
    dataset = call.dataset
    cutoff = call.require("cutoff")
    options = call.options
    paths = {"model_path": options.model, "publish_to": options.publish_to}
    call.deliver(
        fill_credit_gaps(
            call.warehouse, dataset.inputs, dataset.credits, cutoff, **paths
        )
    )


def _expire(call: Invocation) -> None:
    """Delete users inactive since --cutoff, preserving their totals in the report."""
    expire_inactive_users(call.warehouse_with(SESSIONS), call.require("cutoff"))


def _revisions(call: Invocation) -> None:
    """Show the changes in each published snapshot."""
    location = call.options.publish_to or call.warehouse.folder("published")
    call.deliver(report_revisions(read_history(call.spark, location)))


def _sql(call: Invocation) -> None:
    """Run a SELECT over the tables of a data folder, a warehouse or both."""
    options = call.options
    tables = sql.get_warehouse_tables(call.warehouse) if options.warehouse else {}
    tables |= sql.get_dataset_tables(call.dataset) if options.data else {}
    parameters = dict(map(_parameter, options.param))
    call.deliver(sql.run_select(call.spark, tables, options.statement, parameters))


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _query(call: Invocation) -> None:
    """Run a built-in query on a data folder."""
    builtin_queries = get_builtin_queries()
    if call.options.name not in builtin_queries:
        raise SystemExit(
            f"unknown query; choose from: {', '.join(sorted(builtin_queries))}"
        )
    call.deliver(builtin_queries[call.options.name](call.spark, call.require("data")))


_COMMANDS = {
    "run": (
        _run,
        *_TABLE_OPTIONS,
        "--start",
        "--end",
        "--publish-to",
        *_SCORING_OPTIONS,
    ),
    "score": (_score, *_TABLE_OPTIONS, *_SCORING_OPTIONS),
    "report": (_report, *_TABLE_OPTIONS),
    "export": (_export, "--warehouse"),
    "publish": (_publish, "--warehouse", "--publish-to"),
    "incremental": (
        _incremental,
        *_TABLE_OPTIONS,
        "--hours",
        "--max-ranges",
        *_SCORING_OPTIONS,
    ),
    "stream": (_stream, "landing", *_TABLE_OPTIONS, *_SCORING_OPTIONS),
    "run-coded": (_run_coded, *_TABLE_OPTIONS, "--start", "--end", *_SCORING_OPTIONS),
    "daily-coded": (
        _daily_coded,
        *_TABLE_OPTIONS,
        "--start",
        "--hours",
        "--publish-to",
        *_SCORING_OPTIONS,
    ),
    "catch-up-coded": (
        _catch_up_coded,
        *_TABLE_OPTIONS,
        "--hours",
        "--max-ranges",
        *_SCORING_OPTIONS,
    ),
    "stage": (_stage, *_TABLE_OPTIONS),
    "ingest": (_ingest, "database", "--warehouse"),
    "apply-arrivals": (_apply_arrivals, *_TABLE_OPTIONS, *_SCORING_OPTIONS),
    "load-responses": (_load_responses, *_TABLE_OPTIONS, "--mode", "--credit-field"),
    "train": (_train, "--data", "--model"),
    "fill-gaps": (
        _fill_gaps,
        *_TABLE_OPTIONS,
        "--cutoff",
        "--model",
        "--publish-to",
        "--output",
    ),
    "expire": (_expire, "--warehouse", "--cutoff"),
    "revisions": (_revisions, "--warehouse", "--publish-to", "--output"),
    "sql": (_sql, "statement", *_TABLE_OPTIONS, "--param", "--output"),
    "query": (_query, "name", "--data", "--output"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in :mod:`touchline.queries`, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, or a Spark session with the recommended settings."""
    parser = argparse.ArgumentParser(
        "touchline", description="Marketing attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    args.handler(Invocation(spark or build_session(), args))
