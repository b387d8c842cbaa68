"""The command line: run a job or a ready-made query, or look at a stored table."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import models
from starsift.jobs.benchmark import run_benchmark, run_scaling_sweep
from starsift.jobs.frequency import run_frequency_job
from starsift.jobs.history import merge_history, sentiment_as_of, sentiment_history
from starsift.jobs.landing import run_landing_job
from starsift.jobs.load_audit import run_load_audit
from starsift.jobs.presence import run_presence_job
from starsift.jobs.publishing import control_totals, publish_sentiment_tables
from starsift.jobs.rating_audit import run_rating_audit
from starsift.jobs.refresh import run_refresh
from starsift.jobs.release import release_model
from starsift.jobs.upsert import current_predictions, upsert_predictions
from starsift.operators.changes import get_current_reviews
from starsift.operators.corpus import with_review_ids
from starsift.operators.profiles import PROFILES
from starsift.plans import (
    batch_jobs,
    classifiers,
    evaluation,
    loading,
    streams,
    tpch,
    tuning,
    venues,
    words,
)
from starsift.session import build_session
from starsift.sources.publish import CURRENT, Publisher
from starsift.sources.store import MissingTableError, TableStore
from starsift.sources.tables import (
    MissingColumnError,
    create_literal_df,
    read_feed,
    read_reviews,
    stream_files,
)
from starsift.streaming import ingest, learning, orders, scoring

_MODULES = (
    loading,
    words,
    classifiers,
    evaluation,
    tuning,
    venues,
    batch_jobs,
    streams,
    tpch,
)


class _Stream(NamedTuple):
    start: Callable
    reads: str
    keeps: str
    needs_model: bool = False


# Single-source streaming jobs only; multi-source jobs are started from the Python API.
_STREAMING_JOBS = {
    "ingest": _Stream(ingest.ingest_records, "review_landing", "tagged_reviews"),
    "train": _Stream(learning.track_word_counts, "review_train", "counts"),
    "score": _Stream(scoring.score_versions, "review_feed", "predictions", True),
    "hours": _Stream(
        scoring.track_hourly_sentiment, "review_feed", "hourly_sentiment", True
    ),
    "venues": _Stream(
        scoring.track_venue_sentiment, "review_feed", "venue_sentiment", True
    ),
    "pricing": _Stream(orders.track_pricing_summary, "lineitem", "pricing_summary"),
    "orders": _Stream(orders.track_large_orders, "lineitem", "large_orders"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``starsift.plans``, keyed by ``<module>.<function>``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("rows")
    if command is None:
        for name, query in get_builtin_queries().items():
            print(f"{name:44}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        command(build_session(), **options).show(num_rows, truncate=80)
    except (AnalysisException, MissingColumnError, MissingTableError) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    return 0


def _train(
    spark: SparkSession, train_path: str, model_path: str, profile: str
) -> DataFrame:
    return models.train_model(spark, train_path, model_path, PROFILES[profile]).read(
        "priors"
    )


def _upsert(
    spark: SparkSession, model_path: str, load_path: str, output: str
) -> DataFrame:
    store = TableStore(spark, output)
    model = models.load_model(TableStore(spark, model_path))
    upsert_predictions(store, model, read_feed(spark, load_path))
    return current_predictions(store)


def _release(
    spark: SparkSession, model_path: str, test_path: str, feed_path: str, output: str
) -> DataFrame:
    store = TableStore(spark, output)
    model = models.load_model(TableStore(spark, model_path))
    test_df = with_review_ids(read_reviews(spark, test_path))
    release_model(
        store, model, test_df, get_current_reviews(read_feed(spark, feed_path))
    )
    return store.read("decisions")


def _tables(
    spark: SparkSession, output: str, load_paths: Sequence[str], **paths
) -> DataFrame:
    loads = [read_feed(spark, path) for path in load_paths]
    publish_sentiment_tables(spark, output=output, loads=loads, **paths)
    return control_totals(spark, output)


def _history(
    spark: SparkSession, model_path: str, load_path: str, output: str
) -> DataFrame:
    store = TableStore(spark, output)
    model = models.load_model(TableStore(spark, model_path))
    merge_history(store, model, read_feed(spark, load_path))
    return sentiment_history(store)


def _as_of(spark: SparkSession, output: str, instant: datetime) -> DataFrame:
    return sentiment_as_of(TableStore(spark, output), instant)


def _sweep(
    spark: SparkSession, output: str, scales: Sequence[tuple], **options
) -> DataFrame:
    return run_scaling_sweep(spark, dict(scales), output, **options)


def _scale_and_folder(argument: str) -> tuple[float, str]:
    scale_factor, folder = argument.split("=", 1)
    return float(scale_factor), folder


def _follow(
    job: _Stream,
    spark: SparkSession,
    inbox: str,
    output: str,
    model_path: str = "",
    **options,
) -> DataFrame:
    store = TableStore(spark, output)
    if job.needs_model:
        options["model"] = models.load_model(TableStore(spark, model_path))
    job.start(
        stream_files(spark, inbox, job.reads), store=store, **options
    ).awaitTermination()
    return store.read(job.keeps)


def _query(
    spark: SparkSession, name: str, data_folder: str, output: str | None
) -> DataFrame:
    result = get_builtin_queries()[name](spark, data_folder)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)


def _show(spark: SparkSession, output: str, table: str) -> DataFrame:
    return TableStore(spark, output).read(table)


def _publish(
    spark: SparkSession, output: str, folder: str, tables: Sequence[str]
) -> DataFrame:
    store = TableStore(spark, output)
    Publisher(spark, folder).publish({table: store.read(table) for table in tables})
    paths = [{"path": f"{folder}/{CURRENT}/{table}"} for table in tables]
    return create_literal_df(spark, paths, "path string")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, help_text: str, *paths: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    train_test_args = ("train_path", "test_path", "output")
    presence_parser = add_command(
        "presence",
        run_presence_job,
        "store model, scores and predictions",
        *train_test_args,
    )
    presence_parser.add_argument(
        "--resume", action="store_true", help="reuse the finished stages"
    )
    add_command(
        "frequency",
        run_frequency_job,
        "land, stack, train and predict in one call",
        *train_test_args,
    )
    add_command(
        "landing",
        run_landing_job,
        "predict from raw JSON records",
        "landing_path",
        "output",
    )

    train_parser = add_command(
        "train", _train, "train and store a model", "train_path", "model_path"
    )
    train_parser.add_argument("--profile", choices=PROFILES, default="presence")
    add_command(
        "score",
        models.score_reviews,
        "use a stored model",
        "model_path",
        "reviews_path",
        "output",
    )
    add_command(
        "upsert",
        _upsert,
        "merge feed rows into predictions",
        "model_path",
        "load_path",
        "output",
    )
    release_args = ("model_path", "test_path", "feed_path", "output")
    add_command(
        "release", _release, "put a model into use if it tests no worse", *release_args
    )
    tables_parser = add_command(
        "tables",
        _tables,
        "publish model and predictions as plain folders",
        *train_test_args,
    )
    tables_parser.add_argument(
        "load_paths", nargs="*", help="loads of the feed to merge in"
    )
    refresh_args = ("train_path", "test_path", "feed_path", "output")
    refresh_parser = add_command(
        "refresh",
        run_refresh,
        "retrain with the feed, and publish everything",
        *refresh_args,
    )
    refresh_parser.add_argument(
        "--cut-off", type=datetime.fromisoformat, help="ignore later feed rows"
    )
    suspects_args = ("reviews_path", "output")
    suspects_parser = add_command(
        "suspects",
        run_rating_audit,
        "find ratings that belie their text",
        *suspects_args,
    )
    suspects_parser.add_argument(
        "--threshold", type=float, default=SUPPRESS, help="in log odds"
    )
    add_command(
        "history",
        _history,
        "merge feed rows into periods",
        "model_path",
        "load_path",
        "output",
    )
    as_of_parser = add_command(
        "as-of", _as_of, "print a history's verdicts at an instant", "output"
    )
    as_of_parser.add_argument("instant", type=datetime.fromisoformat)

    add_command(
        "audit",
        run_load_audit,
        "load and check the order tables",
        "data_folder",
        "output",
    )
    benchmark_parser = add_command(
        "benchmark", run_benchmark, "time TPC-H 1, 5 and 18", "data_folder", "output"
    )
    benchmark_parser.add_argument(
        "--scale-factor", type=float, default=SUPPRESS, help="to record"
    )
    sweep_parser = add_command(
        "sweep",
        _sweep,
        "time them by data size, and compare all recorded runs",
        "output",
    )
    sweep_parser.add_argument(
        "scales", nargs="+", type=_scale_and_folder, metavar="SCALE=FOLDER"
    )
    for tpch_parser in (benchmark_parser, sweep_parser):
        tpch_parser.add_argument(
            "--start", type=date.fromisoformat, default=SUPPRESS, help="of query 5"
        )

    for name, job in _STREAMING_JOBS.items():
        stream_args = (
            ("model_path", "inbox", "output")
            if job.needs_model
            else ("inbox", "output")
        )
        stream_parser = add_command(
            f"stream-{name}",
            partial(_follow, job),
            f"keep {job.keeps} current",
            *stream_args,
        )
        stream_parser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )

    add_command("list", None, "list the ready-made queries")
    query_parser = add_command("query", _query, "run a ready-made query")
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument("data_folder")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    add_command("show", _show, "print a table that a job has stored", "output", "table")
    publish_parser = add_command(
        "publish", _publish, "offer stored tables as plain folders", "output", "folder"
    )
    publish_parser.add_argument("tables", nargs="+")
    return parser
