"""Sample data fixtures for model evaluation."""

import pytest

from tests.support import get_test_data_dir
from tillhouse.sources.landing import LandingZone


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, spark) -> LandingZone:
    return LandingZone(spark, get_test_data_dir(request.param))


@pytest.fixture
def small_shop(spark) -> LandingZone:
    return LandingZone(spark, get_test_data_dir("sf0.001"))
