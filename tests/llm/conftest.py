from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_SCALE_CONF, configured


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the broadcast (small table) and shuffle (large table) strategies."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "shuffled" else {}):
        yield
