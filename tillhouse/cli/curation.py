"""Commands that maintain the curated zone: its aggregates, merged tables and models."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.options import (
    Commands,
    add_command,
    write_or_show,
    lake_from_args,
    lake_options,
    landing_option,
    output_options,
    run_date_option,
    run_days_from_args,
    run_days_options,
)
from tillhouse.datasets import TRANSACTIONS, USERS
from tillhouse.jobs import curated, merges, sales_mart
from tillhouse.jobs.backfill import filter_by_run_days
from tillhouse.lake import Lake
from tillhouse.models import forecast, propensity, recommendations, segments
from tillhouse.sources.landing import LandingZone

_ModelStep = Callable[[LandingZone, Lake, Namespace], DataFrame]

_MERGE_JOBS = {
    "users": (USERS, merges.merge_users),
    "transactions": (TRANSACTIONS, merges.merge_transactions),
}
_TRAINING_STEPS: dict[str, _ModelStep] = {
    "segments": lambda landing, lake, _: segments.run(landing.sales(), lake),
    "propensity": lambda landing, lake, args: propensity.run(
        landing.timed_clicks(), landing.timed_sales(), lake, args.run_date
    ),
    "recommendations": lambda landing, lake, args: recommendations.run(
        landing.timed_sales(), lake, args.run_date, args.min_confidence
    ),
    "forecast": lambda landing, _, args: forecast.forecast_next_week(
        landing.timed_clicks(), args.run_date
    ),
}
_SCORING_STEPS: dict[str, _ModelStep] = {
    "segments": lambda landing, lake, _: segments.score(
        segments.buying_habits(landing.sales()), lake
    ),
    "propensity": lambda landing, lake, args: propensity.score(
        propensity.aggregate_daily_activity(
            landing.timed_clicks(), landing.timed_sales()
        ),
        lake,
        args.run_date,
    ),
}


def add_commands(subparsers: Commands) -> None:
    """Register the curation subcommands."""
    add_command(subparsers, "publish", _publish, lake_options)
    add_command(
        subparsers,
        "publish-customers",
        _publish_customers,
        lake_options,
        landing_option,
    )
    add_command(
        subparsers,
        "refresh-sales",
        _refresh_sales,
        lake_options,
        landing_option,
        run_days_options,
    )

    parser = add_command(
        subparsers, "merge", _merge, lake_options, landing_option, run_days_options
    )
    parser.add_argument("table", choices=_MERGE_JOBS)

    model_options = (lake_options, landing_option, run_date_option, output_options)
    parser = add_command(subparsers, "train", _train, *model_options)
    parser.add_argument("model", choices=_TRAINING_STEPS)
    parser.add_argument(
        "--min-confidence",
        type=float,
        default=recommendations.MIN_CONFIDENCE,
        help="of a rule for recommendations; 0 keeps all (default: %(default)s)",
    )
    add_command(subparsers, "score", _score, *model_options).add_argument(
        "model", choices=_SCORING_STEPS
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish activity by hour and revenue by country from the processed zone."""
    curated.publish_dashboards(spark, lake_from_args(args))


def _publish_customers(spark: SparkSession, args: Namespace) -> None:
    """Publish the customer summary, the user profile history and the daily visitor sketches."""
    landing = LandingZone(spark, args.landing)
    lake = lake_from_args(args)
    curated.publish_customers(landing.users(), landing.sales(), landing.clicks(), lake)
    curated.publish_user_history(landing.users(), lake)
    curated.publish_visitor_sketches(landing.timed_clicks(), lake)


def _refresh_sales(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the table of daily sales per category for the given run dates.

    Refreshes are idempotent and may overlap or run in any order.
    """
    sales = filter_by_run_days(
        LandingZone(spark, args.landing).sales(), run_days_from_args(args)
    )
    sales_mart.refresh(sales, lake_from_args(args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the uploads for the given run dates, keeping one current row per user or transaction."""
    dataset, merge = _MERGE_JOBS[args.table]
    merge(
        filter_by_run_days(
            LandingZone(spark, args.landing).raw(dataset), run_days_from_args(args)
        ),
        lake_from_args(args),
        args.run_date,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and output its results. Predictive models are trained on events before the run date."""
    write_or_show(
        _TRAINING_STEPS[args.model](
            LandingZone(spark, args.landing), lake_from_args(args), args
        ),
        args,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the current customers with a saved model, without retraining it."""
    write_or_show(
        _SCORING_STEPS[args.model](
            LandingZone(spark, args.landing), lake_from_args(args), args
        ),
        args,
    )
