import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import make_edge_case_documents


@pytest.fixture
def odd(spark: SparkSession) -> DataFrame:
    return make_edge_case_documents(spark)


@pytest.fixture
def empty(odd: DataFrame) -> DataFrame:
    return odd.limit(0)
