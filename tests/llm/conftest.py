import pytest


@pytest.fixture
def frame(spark):
    """Build a DataFrame from rows and a schema string, spread over a few partitions."""
    return lambda rows, schema, parts=3: spark.createDataFrame(rows, schema).repartition(parts)
