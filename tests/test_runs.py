"""The operational runs write every output, keep their laws, and give the same tables when rerun."""

import datetime as dt
import os

import pytest

from totewise.operators import picklist
from totewise.plans import catalog, jobs
from totewise.plans import fulfilment as ful


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _folders(spark, out):
    """All rows of every output folder, as text."""
    return {name: sorted(map(str, spark.read.parquet(path).collect())) for name, path in vars(out).items()}


def test_split_totes_run_writes_all_outputs_and_reruns_the_same(spark, sf_small, tmp_path):
    out = ful.SplitOutputs(*(str(tmp_path / n) for n in
                             ("pick_list", "rejected", "products", "slots", "totals", "oversize")))
    inp = ful.load_inputs(spark, sf_small)
    ful.run_split_totes(spark, inp, out)
    for folder in (out.pick_list, out.rejected, out.slots, out.control_totals):
        assert os.path.isdir(folder)
    totals = {r.stage: r.qty for r in spark.read.parquet(out.control_totals).collect()}
    assert totals["packed"] == totals["labelled"] == totals["pick_list"]
    assert totals["cleaned"] >= totals["packable"] >= totals["packed"]
    written = spark.read.parquet(out.pick_list)
    keys = ["line_id", "tote_no", "pick_qty", "tote_code"]
    first = _rows(written, keys)
    expected = jobs.split_totes(spark, sf_small).withColumnRenamed("qty", "pick_qty")
    assert first == _rows(expected, keys)
    before = _folders(spark, out)
    assert before["products"]
    ful.run_split_totes(spark, ful.load_inputs(spark, sf_small), out)
    assert _folders(spark, out) == before
    reasons = {r.reason for r in spark.read.parquet(out.rejected).select("reason").distinct().collect()}
    assert "header" in reasons


def _texts(df):
    return sorted(map(str, df.collect()))


def _files(path):
    return {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.endswith(".parquet")}


def test_control_totals_show_a_row_lost_between_stages(spark):
    lines = spark.createDataFrame([("packable", 5, 5)], "status string, qty int, pick_qty int")
    packed = spark.createDataFrame([(3, "A"), (2, "B")], "units int, tote_code string")
    listed = spark.createDataFrame([(3,)], "pick_qty int")
    totals = {r.stage: int(r.qty) for r in picklist.control_totals(lines, packed, packed, listed).collect()}
    assert totals == {"cleaned": 5, "packable": 5, "packed": 5, "labelled": 5, "pick_list": 3}
