"""Jobs whose result is not one fixed table: laws, brute-force comparisons
and tolerances, checked on the sf0.01 tables and the odd-row copy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import login, trace, users, warehouse
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_row_number_unordered_laws(spark, root):
    out = warehouse.row_number_unordered(spark, root)
    n = spark.read.parquet(f"{root}/wh_products.parquet").count()
    rns = sorted(r[0] for r in out.select("rn").collect())
    assert rns == list(range(1, n + 1))
    base = spark.read.parquet(f"{root}/wh_products.parquet")
    assert out.drop("rn").exceptAll(base).isEmpty() and base.exceptAll(out.drop("rn")).isEmpty()


def test_login_report_order(spark, root):
    rows = login.login_report(spark, root).collect()
    keys = [((r.last_login is not None, r.last_login), r.user_name) for r in rows]
    for (a_login, a_name), (b_login, b_name) in zip(keys, keys[1:]):
        assert a_login < b_login or (a_login == b_login and a_name >= b_name)


def test_login_report_rare_level(spark, root):
    con = duck(root)
    got = login.login_report(spark, root, level=1).count()
    sql = login.LOGIN_REPORT_SQL.replace("permission_level = 20", "permission_level = 1")
    assert got == len(con.execute(sql).fetchall())


def test_index_advice_report_order(spark, root):
    from quarry.plans import advice
    rows = advice.index_advice_report(spark, root).collect()
    keys = [(r.index_group_handle, r.index_handle, r.column_id) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple((x is not None, x) for x in k))


def test_approx_parameter_coverage_within_tolerance(spark, root):
    approx = {r.query_hash: (r.executions, r.approx_distinct_parameters)
              for r in trace.approx_parameter_coverage(spark, root).collect()}
    exact = {r.query_hash: (r.executions, r.distinct_parameters)
             for r in trace.parameter_coverage(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for h, (n, d) in exact.items():
        assert approx[h][0] == n
        assert abs(approx[h][1] - d) <= math.ceil(0.05 * d)


def test_duration_quantiles_rank_tolerance(spark, root):
    got = {r.query_hash: r for r in trace.query_duration_quantiles(spark, root).collect()}
    con = duck(root)
    durations = {}
    for h, d in con.execute(
            "SELECT query_hash, duration_ms FROM (SELECT DISTINCT event_id, query_hash, duration_ms "
            "FROM rpc_events)").fetchall():
        durations.setdefault(h, []).append(d)
    assert got.keys() == durations.keys()
    for h, values in durations.items():
        values.sort()
        n = len(values)
        assert got[h].executions == n
        for q, v in [(0.5, got[h].p50_ms), (0.95, got[h].p95_ms), (0.99, got[h].p99_ms)]:
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_user_functions_are_reproducible(spark, root):
    for job in (users.row_checksum_job, users.new_id_job, users.seeded_rand_job):
        a = job(spark, root)
        assert a.exceptAll(job(spark, root)).isEmpty()
        assert a.count() == a.select("id").distinct().count()


def test_seeded_rand_job_distribution(spark, root):
    r = users.seeded_rand_job(spark, root)
    n = r.count()
    # Five standard deviations of a tenth's share.
    error = 1.5 / n ** 0.5
    assert abs(r.agg(F.avg("r")).first()[0] - 0.5) <= error
    tenths = dict(r.groupBy(F.floor(F.col("r") * 10)).count().collect())
    assert all(abs(tenths.get(b, 0) / n - 0.1) <= error for b in range(10))


def test_unseeded_new_ids_differ_between_runs(spark, root):
    a = users.new_id_job(spark, root, seed=None).select("guid")
    b = users.new_id_job(spark, root, seed=None).select("guid")
    assert a.intersect(b).isEmpty()


def test_current_time_without_clock_is_one_value(spark, root):
    out = users.current_time_job(spark, root, as_of=None)
    assert out.select("loaded_at").distinct().count() == 1
