"""Run a forecast job or a query. Every job can be run again after a failure."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from cohortcast import catalog
from cohortcast.domain import PLACEHOLDER_ID
from cohortcast.jobs import economic, loading
from cohortcast.jobs.combined import run_combined
from cohortcast.jobs.demographic import run_demographic
from cohortcast.jobs.export import export_runs
from cohortcast.jobs.legacy import LegacyConfig, run_legacy
from cohortcast.jobs.refresh import refresh_forecast, save_forecast
from cohortcast.jobs.repair import repair_rates, with_repaired_rates
from cohortcast.jobs.resumable import YEARS_PER_CHECKPOINT, ResumableForecast
from cohortcast.operators.scenarios import get_runnable_scenarios
from cohortcast.session import build_session
from cohortcast.sources.csv_files import write_csv
from cohortcast.sources.inputs import Inputs
from cohortcast.sources.results import TABLE_LAYOUTS, ResultStore
from cohortcast.sources.saved_runs import with_saved_runs
from cohortcast.streaming import feeds, rates, runs

# Each streaming job, by the table that it keeps, with the feeds that it reads.
STREAMS = {
    "current_migration_rates": (rates.keep_migration_rates, ["migration_rates"]),
    "rate_alerts": (rates.keep_rate_alerts, ["cohort_rates"]),
    "scenario_impact": (rates.keep_scenario_impact, ["cohort_rates"]),
    "run_totals": (runs.keep_run_totals, ["run_population"]),
    "flow_rates": (runs.keep_flow_rates, ["run_population", "run_flows"]),
    "export_progress": (runs.keep_export_progress, ["run_population"]),
    "export_sessions": (runs.keep_export_sessions, ["run_population"]),
}
ECONOMIC_MODELS = {
    "income": economic.INCOME_TABLES,
    "employment": economic.EMPLOYMENT_TABLES,
    "both": economic.ECONOMIC_TABLES,
}

Job = Callable[[Inputs, ResultStore, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    options.run(options)


def _demographic(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Project the population of scenarios and save it, with its flows, by run and year."""
    years = (options.start_yr, options.end_yr)
    run_demographic(
        inputs, store, options.dem_id, *years, options.request, options.econ_id
    ).show()


def _economic(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Turn the population of stored or newly projected runs into income and employment."""
    tables = ECONOMIC_MODELS[options.model]
    if options.latest:
        economic.run_latest(inputs, store, tables)
    else:
        economic.run_economic(inputs, store, options.run_id, tables)


def _combined(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Carry one pair of scenarios through population, income and employment."""
    years = (options.start_yr, options.end_yr)
    print(
        f"run {run_combined(inputs, store, options.dem_id, options.econ_id, *years, options.request)} is complete"
    )


def _legacy(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Project scenarios with the older model."""
    config = LegacyConfig.from_file(options.config) if options.config else None
    run_legacy(inputs, store, config, options.request).show()


def _resume(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Project all scenarios a few years at a time, going on from the last finished year."""
    ResumableForecast(inputs, store).finish(options.years_per_save)


def _refresh(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Save every scenario's final population, or update it for the inputs loaded since some time."""
    if options.since:
        refresh_forecast(inputs, store, options.since)
    else:
        save_forecast(inputs, store)


def _export(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Publish stored cells and flows as result tables."""
    export_runs(inputs, store, options.run_id, options.yr)


def _validate(inputs: Inputs, store: ResultStore, _options: Namespace) -> None:
    """Check the base population and the rates, and set faulty rows aside."""
    loading.validate_base_population(inputs, store).groupBy("status").count().show()
    loading.validate_rates(inputs, store).groupBy(
        "table_name", "problem"
    ).count().show()


def _repair_rates(inputs: Inputs, store: ResultStore, _options: Namespace) -> None:
    """Fill the gaps and replace the impossible values in all demographic rates."""
    repair_rates(inputs, store).groupBy("table_name", "status").count().show()


def _load_csv(_inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Load base population files, and set malformed records aside."""
    loading.load_population_csv(store, options.files, "\r\n" if options.crlf else "\n")


def _merge_rates(inputs: Inputs, store: ResultStore, _options: Namespace) -> None:
    """Merge the quarterly loads of cohort rates into the table of current rates."""
    loading.merge_quarterly_loads(inputs, store)


def _stream(inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Keep a table up to date from the files that arrive in an inbox."""
    job, tables = STREAMS[options.table]
    if job is rates.keep_scenario_impact:
        job = partial(job, scenarios=get_runnable_scenarios(inputs))
    feeds.start(job, tables, options.inbox, store, options.every).awaitTermination()


def _compact(_inputs: Inputs, store: ResultStore, options: Namespace) -> None:
    """Rewrite a result table that was written many times, so that it reads faster."""
    store.table(options.table).compact()


def _query(options: Namespace) -> None:
    """Show the first rows of a ready-made query, or write all of them to a new folder."""
    query = catalog.discover_queries()[options.name]
    keep = (
        {"output": options.results}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    inputs = _load_inputs(options)
    if options.runs_from:
        inputs = with_saved_runs(inputs, ResultStore(inputs.spark, options.runs_from))
    rows = query(inputs.spark, inputs, **keep)
    if options.csv:
        write_csv(rows, options.csv)
    elif options.parquet:
        rows.write.parquet(options.parquet)
    else:
        rows.show()


def _list(_options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog.discover_queries().items():
        print(f"{name}: {catalog.get_docstring_summary(query)}")


def _run_job(job: Job, options: Namespace) -> None:
    inputs = _load_inputs(options)
    job(inputs, ResultStore(inputs.spark, options.results), options)


def _load_inputs(options: Namespace) -> Inputs:
    inputs = Inputs.from_folder(build_session(), options.inputs)
    return (
        with_repaired_rates(inputs, ResultStore(inputs.spark, options.rates_from))
        if options.rates_from
        else inputs
    )


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cohortcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, run: Callable[[Namespace], None] | None = None
    ) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        purpose = catalog.get_docstring_summary(function)
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(run=run or function, inputs=None, rates_from=None)
        return added

    def add_inputs(added: argparse.ArgumentParser) -> None:
        added.add_argument(
            "--inputs", required=True, help="the folder of the input tables"
        )
        added.add_argument(
            "--rates-from",
            metavar="FOLDER",
            help="read the rates that repair-rates saved there",
        )

    def job(function: Job, reads_inputs: bool = True) -> argparse.ArgumentParser:
        added = command(function, partial(_run_job, function))
        if reads_inputs:
            add_inputs(added)
        added.add_argument(
            "--results", required=True, help="the folder of the result tables"
        )
        return added

    demographic = job(_demographic)
    combined = job(_combined)
    legacy = job(_legacy)
    demographic.add_argument(
        "--dem-id", type=int, nargs="+", help="default: all scenarios"
    )
    demographic.add_argument(
        "--econ-id",
        type=int,
        default=PLACEHOLDER_ID,
        help="for the economic jobs that follow",
    )
    combined.add_argument("--dem-id", type=int, required=True)
    combined.add_argument("--econ-id", type=int, required=True)
    legacy.add_argument("--config", help="a TOML file of scenarios, years and versions")
    for forecast in (demographic, combined):
        forecast.add_argument(
            "--start-yr", type=int, help="default: the scenario's own"
        )
        forecast.add_argument("--end-yr", type=int, help="default: the scenario's own")
    for forecast in (demographic, combined, legacy):
        forecast.add_argument(
            "--request",
            help="a new name registers new runs; the same name repeats them",
        )

    economy = job(_economic)
    economy.add_argument("--model", choices=ECONOMIC_MODELS, default="both")
    chosen_runs = economy.add_mutually_exclusive_group()
    chosen_runs.add_argument("--run-id", type=int, nargs="+", help="default: all runs")
    chosen_runs.add_argument(
        "--latest", action="store_true", help="only the run with the greatest id"
    )

    job(_resume).add_argument(
        "--years-per-save", type=int, default=YEARS_PER_CHECKPOINT
    )
    job(_refresh).add_argument(
        "--since", type=_instant, help="an ISO time, in UTC unless it names a zone"
    )
    export = job(_export)
    export.add_argument("--run-id", type=int, nargs="+", help="default: all runs")
    export.add_argument("--yr", type=int, nargs="+", help="default: all years")

    job(_validate)
    job(_repair_rates)
    job(_merge_rates)
    load = job(_load_csv, reads_inputs=False)
    load.add_argument("files", help="a CSV file or a folder of them")
    load.add_argument(
        "--crlf",
        action="store_true",
        help="records end in a carriage return and a line feed",
    )
    job(_compact, reads_inputs=False).add_argument(
        "table", choices=TABLE_LAYOUTS, metavar="TABLE"
    )

    stream = job(_stream)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="holds a folder of Parquet files for each feed"
    )
    stream.add_argument(
        "--every",
        help="poll this often, as in '1 minute'; default: stop when caught up",
    )

    query = command(_query)
    query.add_argument("name", choices=catalog.discover_queries(), metavar="NAME")
    add_inputs(query)
    query.add_argument(
        "--results", help="keep the tables that a batch query saves in this folder"
    )
    query.add_argument(
        "--runs-from",
        metavar="FOLDER",
        help="read runs from these results instead of the inputs",
    )
    destination = query.add_mutually_exclusive_group()
    destination.add_argument("--parquet", metavar="FOLDER")
    destination.add_argument("--csv", metavar="FOLDER")
    command(_list)
    return parser
