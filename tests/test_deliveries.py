"""Deliveries load whole or not at all, the narrow copy is measured, sound products
become a dimension, and calls in progress are counted across midnight."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from quarry import schemas
from quarry.operators.deliveries import load_deliveries
from quarry.operators.workload import peak_concurrency
from quarry.plans import login_loading, warehouse
from quarry.session import RunSpace
from quarry.sources import catalog
from quarry.sources.tables import read_table
from tests.oracle import check, duck


@pytest.fixture
def space(spark):
    s = RunSpace(spark, "test")
    yield s
    s.close()


def load_one_by_one(deliveries, users, stored):
    """The report of loading each delivery in turn, and the ids stored at the end."""
    report = {}
    for at in sorted({d["delivered_at"] for d in deliveries}):
        batch = [(d["log_id"], d["employee_id"]) for d in deliveries if d["delivered_at"] == at]
        times = Counter(log_id for log_id, _ in batch)
        faults = (sum(i is None for i, _ in batch), sum(e is None for _, e in batch),
                  sum(e is not None and e not in users for _, e in batch),
                  sum(i is not None and times[i] > 1 for i, _ in batch),
                  sum(i in stored for i, _ in batch))
        report[at] = (len(batch), not any(faults), *faults)
        if not any(faults):
            stored = stored | set(times)
    return report, stored


def check_load(deliveries, users, table, folder):
    spark = deliveries.sparkSession
    before = spark.table(table).count()
    expected, stored = load_one_by_one(
        deliveries.collect(), {r["id"] for r in users.collect()},
        {r["log_id"] for r in spark.table(table).collect()})
    got = {r[0]: tuple(r)[1:] for r in load_deliveries(deliveries, users, table, folder).collect()}
    assert got == expected
    assert {r["log_id"] for r in spark.table(table).collect()} == stored
    assert spark.table(table).count() == before + sum(r[0] for r in expected.values() if r[1])
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deliveries_load_as_if_one_by_one(spark, space, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table = space.table("log")
    catalog.select_into(read_table(spark, root, "employee_log"), table)
    check_load(read_table(spark, root, "log_deliveries"), read_table(spark, root, "employee"),
               table, space.path("checked"))


def test_rejected_delivery_leaves_its_ids_free(spark, space):
    # Made-up deliveries: the 2nd repeats an id of the 1st, the 3rd one of the rejected 2nd.
    def day(n):
        return dt.datetime(2027, 2, n)
    rows = [(day(1), 1, 7), (day(1), 2, 7), (day(2), 2, 7), (day(2), 3, 7), (day(3), 3, 7),
            (day(4), None, 7), (day(4), 5, None), (day(5), 5, 8), (day(6), 6, 7), (day(6), 6, 7)]
    deliveries = spark.createDataFrame([(*r, None, None, day(1)) for r in rows], schemas.LOG_DELIVERIES)
    users = spark.createDataFrame([(7,)], "id long")
    table = space.table("log")
    catalog.create_table(spark, table, schemas.EMPLOYEE_LOG)
    got = check_load(deliveries, users, table, space.path("first"))
    assert [at.day for at, r in sorted(got.items()) if r[1]] == [1, 3]
    again = check_load(deliveries, users, table, space.path("again"))
    assert again[day(1)] == (2, False, 0, 0, 0, 0, 2)
    assert not any(r[1] for r in again.values())


def test_many_deliveries_of_one_id(spark, space):
    # Made-up deliveries: all share id 1; every second one also has an id of its own.
    at = lambda n: dt.datetime(2027, 2, 1) + dt.timedelta(minutes=n)
    rows = [(at(n), i, 7, None, None, at(0)) for n in range(2000) for i in ([1, 10 + n] if n % 2 else [1])]
    table = space.table("log")
    catalog.create_table(spark, table, schemas.EMPLOYEE_LOG)
    report = load_deliveries(spark.createDataFrame(rows, schemas.LOG_DELIVERIES),
                             spark.createDataFrame([(7,)], "id long"), table, space.path("checked"))
    assert [r["delivered_at"] for r in report.where("accepted").collect()] == [at(0)]
    assert report.where("stored_log_ids = 1").count() == 1999 and spark.table(table).count() == 1


def test_chain_of_shared_ids(spark, space):
    # Made-up deliveries: each shares one id with the next, so every second one loads.
    at = lambda n: dt.datetime(2027, 2, 1) + dt.timedelta(minutes=n)
    deliveries = spark.createDataFrame([(at(n), i, 7, None, None, at(0)) for n in range(7) for i in (n, n + 1)],
                                       schemas.LOG_DELIVERIES)
    table = space.table("log")
    catalog.create_table(spark, table, schemas.EMPLOYEE_LOG)
    got = check_load(deliveries, spark.createDataFrame([(7,)], "id long"), table, space.path("checked"))
    assert [r[1] for _, r in sorted(got.items())] == [n % 2 == 0 for n in range(7)]


def test_no_deliveries_change_nothing(spark, space):
    table = space.table("log")
    catalog.create_table(spark, table, schemas.EMPLOYEE_LOG)
    nothing = spark.createDataFrame([], schemas.LOG_DELIVERIES)
    assert check_load(nothing, spark.createDataFrame([], "id long"), table, space.path("checked")) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copy_size_counts_values_and_files(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sizes = login_loading.covering_copy_size(spark, root)
    check(sizes.drop("stored_bytes"), duck(root), login_loading.COVERING_COPY_SIZE_SQL)
    stored = {r["layout"]: r["stored_bytes"] for r in sizes.collect()}
    assert 0 < stored["copy"] < stored["base"]


def test_every_product_row_is_in_the_dimension_or_set_aside(spark, space, odd):
    products = read_table(spark, odd, "wh_products")
    outcome = {r["product_id"]: r for r in warehouse.build_product_dimension(products, space).collect()}
    dimension = spark.table(space.table("product_dimension")).collect()
    assert {r["product_id"] for r in dimension} == {i for i, r in outcome.items() if r["status"] == "ok"}
    assert len(dimension) == len({r["product_id"] for r in dimension})
    aside = Counter((r["product_id"], r["status"])
                    for r in spark.table(space.table("product_quarantine")).collect())
    assert aside == {(i, r["status"]): r["n_rows"] for i, r in outcome.items() if r["status"] != "ok"}
    assert sum(r["n_rows"] for r in outcome.values()) == products.count()


def test_calls_in_progress_over_midnight(spark):
    # Made-up calls: one runs for two days, two meet without overlap, one takes no time.
    day = dt.datetime(2026, 11, 3)
    hour = dt.timedelta(hours=1)
    calls = [(1, day + hour, Decimal(49 * 3600 * 1000)), (2, day - 2 * hour, Decimal(3600 * 1000)),
             (3, day - hour, Decimal(3600 * 1000)), (3, day - hour, Decimal(3600 * 1000)),
             (4, day - hour, Decimal(0)), (5, day, Decimal("0.01"))]
    events = spark.createDataFrame([(i, 7, ts, ms) for i, ts, ms in calls],
                                   "event_id long, database_id int, ts timestamp_ntz, duration_ms decimal(18,2)")
    got = {r["day"].day: (r["peak_calls"], r["peak_at"]) for r in peak_concurrency(events).collect()}
    assert got == {1: (1, day - 2 * 24 * hour), 2: (2, day - 3 * hour), 3: (1, day)}
