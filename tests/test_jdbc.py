import pytest

from totewise.sources.jdbc import read_sql_source


def test_partitioned_read_needs_bounds(spark):
    # The URL is made up for the test; the check fails before any connection is made.
    with pytest.raises(ValueError, match="lower_bound"):
        read_sql_source(spark, "jdbc:example://nowhere/db", "orders", partition_column="id", num_partitions=4)
