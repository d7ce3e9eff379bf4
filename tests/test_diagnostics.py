"""The one-row-per-series screening table agrees with the separate jobs it combines."""

import math
import os

from vintage.plans import series_jobs as sj


def test_diagnostics_match_their_parts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    diag = {r.series_id: r for r in sj.series_diagnostics(spark, data).collect()}
    adf = {r.series_id: r for r in sj.series_adf_test(spark, data).collect()}
    orders = {r.series_id: (r.p, r.q) for r in sj.series_order_suggestion(spark, data).collect()}
    peaks = {r.series_id: r.lag for r in sj.series_seasonal_peak(spark, data).collect()}
    lengths = {r.series_id: r["count"] for r in sj.log_diffs(spark, data).groupBy("series_id").count().collect()}
    assert diag and set(adf) <= set(diag)
    for sid, row in diag.items():
        if sid in adf:
            a = adf[sid]
            assert row.status == a.status
            assert (row.statistic is None and a.statistic is None) or math.isclose(row.statistic, a.statistic, rel_tol=1e-12)
            assert row.stationary == (None if a.status != "ok" else a.p_value < 0.05)
        assert (row.p, row.q) == orders.get(sid, (None, None))
        assert row.seasonal_lag == peaks.get(sid)
    assert {k: v.n for k, v in diag.items()} == lengths
