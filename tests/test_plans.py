"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

import pytest

from totewise.operators import master, reports
from totewise.plans import fulfilment, jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tote_splitting_never_funnels_lines_into_one_partition(spark, sf_small):
    plan = _plan(jobs.split_totes(spark, sf_small))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(work_date" in plan
    assert "MapInArrow" in plan


def test_feed_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.assign_line_ids(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "pick_feed" in line]
    assert scans and all("col1," not in s and "col17" not in s for s in scans)


def test_header_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.drop_header_rows(spark, sf_small))
    assert "PushedFilters: [IsNotNull(col6)]" in plan


def test_day_partitioned_archive_is_pruned(spark, tmp_path):
    rows = [(i, dt.date(2025, 9, 20) + dt.timedelta(days=i % 20)) for i in range(200)]
    path = str(tmp_path / "archive")
    spark.createDataFrame(rows, "line_id long, work_date date").write.partitionBy("work_date").parquet(path)
    recent = reports.filter_trailing_dates(spark.read.parquet(path), dt.date(2025, 10, 6), 7)
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(work_date" in plan
    assert recent.count() == len([r for r in rows if r[1] > dt.date(2025, 9, 29)])


@pytest.fixture
def eager_splitting(spark, monkeypatch):
    """Joins are not broadcast, and small partitions already count as skewed."""
    monkeypatch.setattr(master, "BROADCAST_ROWS", 0)
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _splits_hot_keys(df) -> bool:
    df.collect()
    return "skew=true" in _plan(df)


def test_lines_of_a_hot_product_are_split(spark, data_root, eager_splitting):
    # Only rows from several tasks can be split, and the table is one file.
    inp = fulfilment.load_inputs(spark, f"{data_root}/sf0.01")
    inp.feed = inp.feed.repartition(8)
    assert _splits_hot_keys(fulfilment.allocations(inp, carry=[]))
    assert _splits_hot_keys(master.enrich_from_master(fulfilment.cleaned_lines(inp), inp.products))
