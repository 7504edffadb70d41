"""Build features, train models and score applicants from a folder of raw tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.assessment import assess
from creditloom.operators.fitted import STATE_FILE
from creditloom.plans.books import INSTALLMENTS
from creditloom.plans.boosted import (
    CHALLENGER,
    PRODUCTION,
    latest_boosted,
    train_boosted,
)
from creditloom.plans.feature_store import SORT_SETTING, FeatureStore
from creditloom.plans.preselection import run_preselection
from creditloom.plans.scorecard import latest_scorecard, train_scorecard
from creditloom.plans.scoring import score_applicants
from creditloom.queries import (
    evaluation,
    exploration,
    feature_store,
    intake,
    modelling,
    preparation,
    screening,
)
from creditloom.queries.workspace import OUTPUT_SETTING
from creditloom.session import build_session
from creditloom.sources.files import Location
from creditloom.sources.raw import FORMATS, read_file_stream
from creditloom.sources.schemas import CUSTOMER_KEY, RAW_SCHEMAS, TARGET
from creditloom.streaming.books import start_book_stream, read_book
from creditloom.streaming.monitor import start_monitor_stream, read_monitor
from creditloom.streaming.scoring import (
    ArrivalScorer,
    start_scoring_stream,
    read_scores,
)

SCORECARD = "scorecard"
MODEL_CONFIGS = {config.name: config for config in (PRODUCTION, CHALLENGER)}
QUERIES = {
    name: function
    for module in (
        intake,
        feature_store,
        exploration,
        screening,
        preparation,
        modelling,
        evaluation,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _refresh(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Build any missing or stale feature books and base tables."""
    return store.refresh()


def _preselect(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Run feature selection on the training base table and save the selected features."""
    return run_preselection(store).table()


def _train(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Train a model and publish it as a new version."""
    if args.model == SCORECARD:
        return train_scorecard(store).metrics
    return train_boosted(
        store, MODEL_CONFIGS[args.model].within(args.budget_seconds)
    ).metrics


def _assess(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Write the full evaluation report for a model's latest version."""
    version = (
        latest_scorecard(store)
        if args.model == SCORECARD
        else latest_boosted(store, MODEL_CONFIGS[args.model])
    )
    tables = assess(
        version.scores,
        version.score_column,
        TARGET,
        CUSTOMER_KEY,
        version.model.importances,
    )
    return (store.location / "assessments" / args.model).write_tables(tables)["ranking"]


def _score(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Score new applicants with the latest production model."""
    return score_applicants(store, args.run_date)


def _query(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query and write its result."""
    store.spark.conf.set(OUTPUT_SETTING, args.output)
    return (store.location / "reports" / args.name).write_table(
        QUERIES[args.name](store.spark, args.raw)
    )


def _read_input_stream(
    store: FeatureStore, args: argparse.Namespace, table: str
) -> DataFrame:
    return read_file_stream(
        Location(store.spark, args.inbox),
        RAW_SCHEMAS[table],
        args.format,
        args.files_per_batch,
    )


def _follow_payments(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Update the installments feature book as payment files arrive."""
    book_dir = store.location / "live" / "book_installments"
    start_book_stream(
        _read_input_stream(store, args, "installments_payments"),
        INSTALLMENTS,
        book_dir,
        args.every,
    ).awaitTermination()
    return read_book(INSTALLMENTS, book_dir)


def _follow_outcomes(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Update a score's cohort monitor as labelled applications arrive."""
    monitor_dir = store.location / "live" / f"monitor_{args.score}"
    start_monitor_stream(
        _read_input_stream(store, args, "application_train"),
        args.score,
        monitor_dir,
        args.every,
    ).awaitTermination()
    return read_monitor(monitor_dir)


def _follow_applicants(store: FeatureStore, args: argparse.Namespace) -> DataFrame:
    """Score applications as they arrive, fitting the streaming model on the first run."""
    scoring_dir = store.location / "live" / "scoring"
    if not (scoring_dir / "model" / STATE_FILE).exists():
        ArrivalScorer.fit(
            store.raw.read("application_train"), store.raw.read("bureau")
        ).write(scoring_dir / "model")
    applications = _read_input_stream(store, args, "application_test")
    start_scoring_stream(
        applications,
        ArrivalScorer.load(scoring_dir / "model"),
        scoring_dir,
        args.run_date,
        args.every,
    ).awaitTermination()
    return read_scores(scoring_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, streaming: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--raw", required=True, help="folder with the delivered tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for books, models, scores and reports",
        )
        subparser.add_argument(
            "--sorted",
            action="store_true",
            help="sort each file of a feature table by its key",
        )
        if streaming:
            subparser.add_argument(
                "--inbox", required=True, help="folder in which files arrive"
            )
            subparser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
        return subparser

    model_kwargs = {"choices": [SCORECARD, *MODEL_CONFIGS]}
    run_date_kwargs = {
        "type": date.fromisoformat,
        "help": "scoring date, today by default",
    }
    add_command("refresh", _refresh)
    add_command("preselect", _preselect)
    train_parser = add_command("train", _train)
    train_parser.add_argument("model", **model_kwargs)
    train_parser.add_argument(
        "--budget-seconds", type=float, help="time for the search of boosting settings"
    )
    add_command("assess", _assess).add_argument("model", **model_kwargs)
    add_command("score", _score).add_argument("--run-date", **run_date_kwargs)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    add_command("follow-payments", _follow_payments, streaming=True)
    add_command("follow-outcomes", _follow_outcomes, streaming=True).add_argument(
        "--score", default="ext_score_2"
    )
    add_command("follow-applicants", _follow_applicants, streaming=True).add_argument(
        "--run-date", **run_date_kwargs
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.sorted:
        spark.conf.set(SORT_SETTING, "true")
    args.run(FeatureStore(spark, args.raw, args.output), args).show(truncate=60)
