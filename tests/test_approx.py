"""Approximate reports stay within 2% of the exact ones."""

import os

from parcelstar.plans import jobs


def _rel(a, b):
    return abs(a - b) / b if b else abs(a)


def test_approx_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.year, r.month): r.total_services
             for r in jobs.services_by_month(spark, folder).collect()}
    approx = {(r.year, r.month): r.services_estimate
              for r in jobs.approx_services_by_month(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(_rel(approx[k], exact[k]) <= 0.02 for k in exact)

    cells = {(r.client_name, r.year, r.month): r.total_services
             for r in jobs.services_by_client_month(spark, folder).collect()
             if r.total_services > 0}
    est = {(r.client_name, r.year, r.month): r.services_estimate
           for r in jobs.approx_services_by_client_month(spark, folder).collect()}
    assert est.keys() == cells.keys()
    assert all(_rel(est[k], cells[k]) <= 0.02 for k in cells)

    p = jobs.approx_delivery_time_percentiles(spark, folder).first()
    x = jobs.delivery_time_percentiles(spark, folder).first()
    assert p["services"] == x["services"]
    assert all(_rel(p[c], x[c]) <= 0.02 for c in ["p50_hours", "p90_hours", "p99_hours"])
