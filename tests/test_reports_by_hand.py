"""Reports over small tables with results worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry import schemas
from quarry.operators.sensitivity import parameter_sensitivity
from quarry.plans import advice, login_loading, star, trace, users

NOV = lambda day, hour=0: dt.datetime(2026, 11, day, hour)
JAN = lambda day: dt.datetime(2026, 1, day)


def event(event_id, query, ts, ms, parameter=None, database=7, statement="SELECT 1"):
    return (event_id, "rpc_completed", ts, query, statement, 60, Decimal(str(ms)), parameter, "app", database,
            "LoginApp", False, "None")


TABLES = {
    "rpc_events": [
        event(1, "a", NOV(1), 10, " 5 "), event(1, "a", NOV(1), 10, " 5 "), event(2, "a", NOV(1), 30, "@EmployeeId=5"),
        event(3, "a", NOV(20), 5, "6"), event(4, "a", NOV(21), 5, "x"),
        event(5, "b", NOV(2), 30000, None, 7, "select * from  dbo.[Users] ;"), event(6, "b", NOV(20), 60, None, 7, "select * FROM users"),
        event(7, "c", NOV(20), 1, None, 8, "select 1 from users")],
    "employee_log": [
        (1, 5, JAN(1), None, JAN(1), None), (1, 6, JAN(1), "n", JAN(1), JAN(3)), (1, 6, JAN(1), "n", JAN(1), JAN(3)),
        (2, 5, None, "x", JAN(2), None)],
    "employee": [(5, " Ann", 1, JAN(1), None), (6, "ANN ", 2, JAN(1), None), (7, "bob", 2, JAN(1), None)],
    "star_products": [(1, "p1", "VHS", None), (2, "p2", "Games", None)],
    "star_customers": [(1, "a", "b", "North"), (2, "c", "d", "North"), (3, "e", "f", "South")],
    "star_sales": [
        (1, 1, 1, dt.date(2026, 1, 5), 2, Decimal(10)), (2, 2, 1, dt.date(2026, 2, 5), 1, Decimal(5)),
        (3, 1, 2, dt.date(2026, 1, 9), None, Decimal(20)), (4, 1, 9, dt.date(2026, 1, 9), 1, Decimal(7))],
    "index_advice": [(1, 7, "[LoginApp].[dbo].[users] ;", []), (2, 7, "[LoginApp].[dbo].[users]", []),
                     (3, 8, "[W].[dbo].[other]", [])],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_queries_before_and_after_a_change(spark, root):
    got = trace.query_regressions(spark, root).collect()
    assert [tuple(r)[:5] for r in got] == [("a", 2, 2, 20.0, 5.0), ("b", 1, 1, 30000.0, 60.0), ("c", 0, 1, None, 1.0)]
    assert [r["slowdown"] for r in got] == [0.25, 0.002, None]
    impact = {r["phase"]: r for r in trace.workload_impact(spark, root).collect()}
    assert (impact["before"]["mean_ms"], impact["after"]["mean_ms"], impact["after"]["speedup"]) == (20.0, 5.0, 4.0)
    assert impact["before"]["daily_executions"] == pytest.approx(4 / 3)


def test_profiles_of_the_trace(spark, root):
    assert rows(trace.redelivery_profile(spark, root), "query_hash", "delivered", "events", "redelivered_events",
                "extra_copies") == [("a", 5, 4, 1, 1), ("b", 2, 2, 0, 0), ("c", 1, 1, 0, 0)]
    assert rows(trace.timeout_profile(spark, root), "query_hash", "timeouts", "timeout_share") == [
        ("a", 0, 0.0), ("b", 1, 0.5), ("c", 0, 0.0)]
    # User 5 was asked for twice; its only current row is that of log id 2.
    assert rows(trace.lookup_replay(spark, root), "employee_id", "calls", "rows_returned") == [(5, 2, 1), (6, 1, 1)]


def test_tables_worth_an_index(spark, root):
    got = advice.index_advice_priority(spark, root).collect()
    assert [tuple(r) for r in got] == [(7, "users", 2, 1, 2, Decimal("30060.00")), (8, "other", 1, 0, 0, Decimal("0.00"))]


def test_versions_of_the_log(spark, root):
    assert rows(login_loading.version_histogram(spark, root), "versions", "log_ids", "delivered_rows") == [(1, 1, 1), (2, 1, 3)]
    history = rows(login_loading.login_log_history(spark, root), "log_id", "version", "valid_from", "valid_to", "changed")
    assert history == [(1, 1, JAN(1), JAN(3), []), (1, 2, JAN(3), None, ["employee_id", "notes"]), (2, 1, JAN(2), None, [])]


def test_names_shared_by_users(spark, root):
    got = users.shared_user_names(spark, root).collect()
    assert len(got) == 1 and {"ann", 2} <= set(got[0])


def test_sales_reports(spark, root):
    grid = {(r[0], r[1]): tuple(r)[2:] for r in star.sales_grid(spark, root).collect()}
    assert len(grid) == 4 and grid["North", "VHS"] == (2, Decimal("30.00")) and grid["South", "Games"][0] == 0
    top = star.top_customers_by_region(spark, root).collect()
    assert [r["customer_id"] for r in sorted(top, key=lambda r: r["rank"]) if r["region"] == "North"] == [2, 1]
    monthly = [tuple(r) for r in star.monthly_sales(spark, root).collect()]
    assert len(monthly) == 2 and any(Decimal("37.00") in r for r in monthly)
    assert star.customer_retention(spark, root).count() > 0


def test_products_bought_together(spark, root):
    # Customers 1 and 2 count; both buy product 1, one of them also product 2.
    assert rows(star.product_affinity(spark, root), "*") == [(1, 2, 2, 1, 1, 1.0)]


def test_parameters_that_decide_the_duration(spark):
    def calls(query, values):
        return [(f"{query}{i}", query, p, Decimal(ms)) for i, (p, ms) in enumerate(values)]

    log = spark.createDataFrame(
        calls("decides", [("a", 5), (" a ", 5), ("b", 9), ("b", 9), ("c", "9.5"), (None, 1)])
        + calls("mixed", [("a", 1), ("a", 4), ("b", 2), ("b", 3)])
        + calls("alone", [("a", 1), ("b", 2)]) + calls("even", [("a", 3), ("a", 3)]) + calls("none", [(None, 3)]),
        "event_id string, query_hash string, parameter string, duration_ms decimal(18,2)")
    got = {r["query_hash"]: tuple(r)[1:] for r in parameter_sensitivity(log.union(log)).collect()}
    # mixed: ranks 1, 4, 2, 3 leave 4.5 + 0.5 inside the values, of 5 in all.
    assert got == {"decides": (5, 3, 1.0), "mixed": (4, 2, pytest.approx(1 - (5 / 2) / (5 / 3))),
                   "alone": (2, 2, None), "even": (2, 1, None)}
