import pytest

from tests.llm.corpus import SMALL_BATCHES
from tests.support import settings


@pytest.fixture
def small_batches(spark):
    with settings(spark, SMALL_BATCHES):
        yield
