import pytest

from compare import duckdb_rows
from conftest import folder, odd_folder
from ledgerflow import queries as Q

FOLDERS = [folder("sf0.001"), folder("sf0.01")] + ([odd_folder()] if odd_folder() else [])


def test_fact_rows_from_bronze_counts(spark):
    data = folder("sf0.01")
    rows = Q.fact_rows_from_bronze(spark, data)
    got = {r.txn_type: r[1] for r in rows.groupBy("txn_type").count().collect()}
    exp = dict(duckdb_rows(data, """
        SELECT 'PAYIN', COUNT(*) FROM payins WHERE created_on > TIMESTAMPTZ '1970-01-01 00:00:00+00'
        UNION ALL
        SELECT 'PAYOUT', COUNT(*) FROM payouts WHERE created_on > TIMESTAMPTZ '1970-01-01 00:00:00+00'"""))
    assert got == exp


def test_silver_rerun_appends_nothing(spark):
    assert Q.silver_rerun_noop(spark, folder("sf0.001")).count() == 0


def test_quantiles_within_rank_error(spark):
    data = folder("sf0.01")
    got = {r.txn_type: r for r in Q.approx_amount_quantiles(spark, data).collect()}
    for txn_type, r in got.items():
        values = sorted(v for (v,) in duckdb_rows(
            data, f"SELECT txn_amount FROM fact_history WHERE txn_type = '{txn_type}' AND txn_amount IS NOT NULL"))
        assert r.rows == len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import bisect
            import math
            exact_rank = math.ceil(p * len(values))
            lo = bisect.bisect_left(values, est) + 1
            hi = bisect.bisect_right(values, est)
            assert min(abs(lo - exact_rank), abs(hi - exact_rank)) <= 0.01 * len(values)


def test_amount_cast_check_finds_only_non_numbers(spark):
    rows = Q.amount_cast_check(spark, folder("sf0.01")).collect()
    import re
    pattern = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    for r in rows:
        assert not pattern.match(r.txn_amount.strip())
