"""Manifest ordering and quantile accuracy, checked against DuckDB over the same tables."""

import math

import pytest

from tests.compare import duck
from totewise.plans import jobs, reference_sql

GROSS_BY_MODE = (reference_sql._with(reference_sql._DATED_HISTORY, ",",
                                     reference_sql.TOTE_TOTALS.format(source="recent_history"))
                 + "\nSELECT delivery_mode, CAST(gross_kg AS DOUBLE) FROM classified WHERE gross_kg IS NOT NULL")


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_manifest_is_ordered_by_day_route_and_tote(spark, sf_small, odd_dir, which):
    folder = sf_small if which == "sf0.001" else odd_dir
    got = [(r.work_date, r.route, r.tote_id) for r in jobs.tote_manifest(spark, folder).collect()]
    want = [(r[0], r[1], r[2]) for r in duck(folder).execute(reference_sql.TRAILING_WEEK_MANIFEST).fetchall()]
    assert got == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_weight_quantiles_lie_within_one_percent_of_the_exact_rank(spark, sf_small, odd_dir, which):
    folder = sf_small if which == "sf0.001" else odd_dir
    weights = {}
    for mode, kg in duck(folder).execute(GROSS_BY_MODE).fetchall():
        weights.setdefault(mode, []).append(kg)
    rows = {r.delivery_mode: r for r in jobs.approx_tote_weight_quantiles(spark, folder).collect()}
    assert set(rows) == set(weights)
    for mode, values in weights.items():
        values.sort()
        n = len(values)
        assert rows[mode].totes == n
        for q, got in ((0.5, rows[mode].p50), (0.9, rows[mode].p90), (0.99, rows[mode].p99)):
            target, slack = math.ceil(q * n), 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert any(abs(r - target) <= slack for r in ranks), (mode, q, got, target)
