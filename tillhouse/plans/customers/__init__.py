"""Plans for customer profiling, scoring and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers
from tillhouse.jobs import curated
from tillhouse.lake import Lake
from tillhouse.models import propensity, segments
from tillhouse.plans.defaults import PURCHASE_CUTOFF, RUN_DATE
from tillhouse.sources.landing import LandingZone


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per user with profile attributes and browsing and spending metrics.

    This is the source table for customer lists, and includes users with no activity.
    """
    landing = LandingZone(spark, data_dir)
    return curated.publish_customers(
        landing.users(), landing.sales(), landing.clicks(), Lake.scratch(spark)
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all buyers.

    High spend with a low recency score identifies valuable customers at risk of churn.
    """
    return customers.rfm_scores(LandingZone(spark, data_dir).timed_sales(), today)


def signup_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and spend by signup channel and age band.

    Shows which channels acquire paying customers rather than just signups.
    """
    landing = LandingZone(spark, data_dir)
    return customers.channel_conversion(landing.users(), landing.sales())


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly signup cohort for each subsequent week.

    Comparing cohorts at the same age shows whether retention is improving for newer customers.
    """
    landing = LandingZone(spark, data_dir)
    return customers.cohort_retention(landing.users(), landing.timed_clicks())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments, save the model and assign each buyer to a segment.

    Segments are numbered by ascending revenue, so their labels stay consistent when the model is retrained.
    """
    return segments.run(LandingZone(spark, data_dir).sales(), Lake.scratch(spark))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = PURCHASE_CUTOFF
) -> DataFrame:
    """Train, save and apply a model of each visitor's purchase probability in the two weeks from the cutoff.

    The probabilities can be used to target campaigns. ``bought`` is the ground-truth label for evaluation.
    """
    landing = LandingZone(spark, data_dir)
    return propensity.run(
        landing.timed_clicks(), landing.timed_sales(), Lake.scratch(spark), cutoff
    )
