"""Synthetic table generators: the counts and ranges their rules imply,
identical rows under any partitioning, and the same draws recomputed by
DuckDB from the md5 rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from quarry.sources import generate as g


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_number_series(spark):
    s = g.number_series(spark, 1000)
    assert s.agg(F.min("number"), F.max("number"), F.count("*")).first() == (1, 1000, 1000)


def test_values_source(spark):
    df = g.values_source(spark, [(1, "Gaming", Decimal("42.42"))],
                         "product_id long, product_category string, price decimal(18,2)")
    assert df.collect()[0].price == Decimal("42.42")


def test_employees_rules(spark):
    users = g.gen_employees(spark, 10_000, seed=5)
    stats = users.agg(
        F.count_if(F.col("permission_level") == 1).alias("level1"),
        F.min(F.when(F.col("permission_level") != 1, F.col("permission_level"))).alias("lo"),
        F.max("permission_level").alias("hi"),
        F.min(F.length("user_name")).alias("min_len"), F.max(F.length("user_name")).alias("max_len"),
        F.count_distinct("user_name").alias("names"), F.count_if(F.col("modified_date").isNull()).alias("nulls"),
    ).first()
    assert stats.level1 == 10 and stats.lo == 2 and stats.hi == 20
    assert 4 <= stats.min_len and stats.max_len <= 19
    assert stats.names < 10_000 and stats.nulls == 10_000
    assert users.where(F.col("user_name").rlike(r"^[a-z]+\.[a-z]+$")).count() == 10_000


def test_employee_log_rules_at_full_size(spark):
    log = g.gen_employee_log(spark, 3_000_000, 10_000, seed=5)
    stats = log.agg(
        F.count_if(F.col("employee_id") == 1).alias("user1"),
        F.count_if(F.col("notes").isNotNull()).alias("notes"),
        F.min(F.length("notes")).alias("min_note"), F.max(F.length("notes")).alias("max_note"),
        F.min("employee_id").alias("lo"), F.max("employee_id").alias("hi"),
        F.min("last_login").alias("first"), F.max("last_login").alias("last"),
    ).first()
    assert stats.user1 == 30 and stats.notes == 120_000
    assert 27 <= stats.min_note and stats.max_note <= 52
    assert stats.lo == 1 and stats.hi == 10_000
    assert stats.first >= dt.datetime(2000, 1, 1) and stats.last <= dt.datetime(2009, 12, 29)


def test_warehouse_products_rules(spark):
    products = g.gen_warehouse_products(spark, 100_000, seed=5)
    stats = products.agg(F.min("price"), F.max("price"),
                         (F.count_if(F.col("price") < 50) / F.count("*")).alias("cheap")).first()
    assert stats[0] >= Decimal("10") and stats[1] <= Decimal("495")
    assert 0.12 < stats.cheap < 0.17
    cats = dict(products.groupBy("product_category").count().collect())
    assert cats == {"Video Games": 33334, "Sports Cards": 33333, "VHS": 33333}


def test_star_tables_rules(spark):
    products = g.gen_star_products(spark, 1000, seed=5)
    customers = g.gen_star_customers(spark, 1000)
    sales = g.gen_star_sales(spark, 10_000, 1000, 1000, seed=5, as_of=dt.date(2026, 12, 31))
    assert dict(products.groupBy("category").count().collect()) == {
        "Video Games": 334, "Sports Cards": 333, "VHS": 333}
    assert set(dict(customers.groupBy("region").count().collect()).values()) == {250}
    p = products.agg(F.min("price"), F.max("price")).first()
    assert p[0] >= Decimal("10.00") and p[1] <= Decimal("110.00")
    assert sales.join(products, "product_id", "left_anti").isEmpty()
    assert sales.join(customers, "customer_id", "left_anti").isEmpty()
    s = sales.agg(F.min("sale_date"), F.max("sale_date"), F.min("quantity"), F.max("quantity")).first()
    assert s[0] >= dt.date(2026, 1, 1) and s[1] <= dt.date(2026, 12, 31) and (s[2], s[3]) == (1, 5)


def test_same_rows_under_any_partitioning(spark):
    for make in (lambda p: g.gen_employees(spark, 5000, seed=2, partitions=p),
                 lambda p: g.gen_employee_log(spark, 20_000, 5000, seed=2, partitions=p),
                 lambda p: g.gen_star_sales(spark, 5000, seed=2, partitions=p)):
        assert same(make(1), make(16))


def test_draws_match_duckdb_md5_rule(spark):
    got = sorted(tuple(r) for r in g.gen_star_sales(spark, 500, seed=9).select(
        "sale_id", "product_id", "quantity").collect())
    sql = """
    SELECT n AS sale_id,
           1 + ((('0x' || substr(md5('9:product:' || n), 1, 8))::BIGINT) % 1000) AS product_id,
           1 + ((('0x' || substr(md5('9:quantity:' || n), 1, 8))::BIGINT) % 5) AS quantity
    FROM range(1, 501) t(n) ORDER BY 1
    """
    assert got == [tuple(r) for r in duckdb.sql(sql).fetchall()]
