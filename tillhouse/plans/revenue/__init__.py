"""Plans that report on revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import journeys, sketches
from tillhouse.sources.landing import LandingZone


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the last page the buyer browsed before cart and checkout.

    Indicates which pages drive sales. A sale with no such click in the one-day lookback window gets a null page.
    """
    landing = LandingZone(spark, data_dir)
    return journeys.last_click_attribution(
        landing.timed_sales(), landing.timed_clicks()
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of sale totals by category and currency.

    Shows typical and unusually large purchase amounts without a full sort of the sales.
    """
    return sketches.sale_total_quantiles(LandingZone(spark, data_dir).sales())
