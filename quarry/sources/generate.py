"""Synthetic tables for the login, warehouse and star-schema data sets.

Every generator is a projection over ``spark.range``: no shuffle, no UDF,
and each value is drawn from (seed, salt, row number), so the rows are the
same under any partitioning and in every run. The row number ``n`` starts
at 1 and is the table's identity key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.functions.hashing import seeded_draw

# Letters the text generators slice from, repeated twice (52 characters).
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Product categories by row number modulo 3 (1, 2, then 0).
PRODUCT_CATEGORIES = ["Video Games", "Sports Cards", "VHS"]
# Customer regions by row number modulo 4 (1, 2, 3, then 0).
REGIONS = ["North", "South", "East", "West"]
# First login day of the generated log; days are drawn from 0..3650 after it.
LOGIN_ANCHOR = dt.date(2000, 1, 1)


def number_series(spark: SparkSession, n: int, name: str = "number") -> DataFrame:
    """The integers 1..n in one long column."""
    return spark.range(1, n + 1).select(F.col("id").alias(name))


def values_source(spark: SparkSession, rows: Sequence[Sequence],
                  schema: T.StructType | str) -> DataFrame:
    """Literal rows with a declared schema."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def gen_int(key, low: int, high: int, seed, salt: str) -> Column:
    """Uniform integer in low..high, both ends included."""
    span = high - low + 1
    digits = 8 if span < 2 ** 24 else 15
    return (F.lit(low) + F.pmod(seeded_draw(key, seed, salt, digits), F.lit(span))).cast("long")


def gen_cycle(key, labels: Sequence[str]) -> Column:
    """Round-robin label by row number: row 1 gets labels[0], row k+1 wraps."""
    k = len(labels)
    index = (F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(k)) - 1 + k) % k
    return F.element_at(F.array(*[F.lit(x) for x in labels]), (index + 1).cast("int"))


def gen_rare_value(key, every: int, rare, other: Column) -> Column:
    """``rare`` on every ``every``-th row, ``other`` elsewhere: planted skew."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k % F.lit(every) == 0, F.lit(rare)).otherwise(other)


def gen_sparse(key, every: int, value: Column) -> Column:
    """``value`` on every ``every``-th row, NULL elsewhere."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k % F.lit(every) == 0, value)


def gen_text(key, min_len: int, max_len: int, seed, salt: str) -> Column:
    """A slice of the doubled alphabet starting at a random letter 1..26 with a
    random length min_len..max_len, clipped at the end of the 52 letters."""
    start = gen_int(key, 1, 26, seed, f"{salt}:start")
    length = gen_int(key, min_len, max_len, seed, f"{salt}:length")
    return F.lit(ALPHABET * 2).substr(start.cast("int"), length.cast("int"))


def gen_date(key, anchor: dt.date, days: int, seed, salt: str, backwards: bool = False) -> Column:
    """A day drawn from anchor..anchor+days (or anchor-days..anchor)."""
    offset = gen_int(key, 0, days, seed, salt).cast("int")
    return F.date_add(F.lit(anchor), -offset if backwards else offset)


def gen_money(key, seed, salt: str, kind: str = "product") -> Column:
    """A price: ``product`` is U(1, 5) * U(10, 99), ``uniform`` is a cent
    amount over 10.00..110.00. Built from integers, then cast to decimal."""
    if kind == "product":
        amount = gen_int(key, 1, 5, seed, f"{salt}:a") * gen_int(key, 10, 99, seed, f"{salt}:b")
        return amount.cast(schemas.MONEY)
    if kind == "uniform":
        cents = gen_int(key, 1000, 11000, seed, salt)
        return (cents.cast(T.DecimalType(18, 0)) / F.lit(100)).cast(schemas.MONEY)
    raise ValueError(f"unknown money kind {kind!r}")


def _rows(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("n"))


def gen_warehouse_products(spark: SparkSession, n: int = 100_000, seed=1,
                           partitions: int | None = None) -> DataFrame:
    """Warehouse products: cyclic categories, prices 10..495 as products of two draws."""
    return _rows(spark, n, partitions).select(
        F.col("n").alias("product_id"),
        F.concat(F.lit("Product"), F.col("n").cast("string")).alias("product_name"),
        gen_cycle("n", PRODUCT_CATEGORIES).alias("product_category"),
        gen_money("n", seed, "price").alias("price"))


def gen_employees(spark: SparkSession, n: int = 10_000, seed=1,
                  as_of: dt.datetime = dt.datetime(2026, 11, 1),
                  partitions: int | None = None) -> DataFrame:
    """Users: names of two letter runs joined by '.', level 1 on every
    1000th user, else a uniform level 2..20."""
    name = F.concat(gen_text("n", 6, 8, seed, "first"), F.lit("."),
                    gen_text("n", 7, 10, seed, "last"))
    level = gen_rare_value("n", 1000, 1, gen_int("n", 2, 20, seed, "level"))
    return _rows(spark, n, partitions).select(
        F.col("n").alias("id"), name.alias("user_name"),
        level.cast("int").alias("permission_level"),
        F.lit(as_of).cast("timestamp_ntz").alias("created_date"),
        F.lit(None).cast("timestamp_ntz").alias("modified_date"))


def gen_employee_log(spark: SparkSession, n: int = 3_000_000, employees: int = 10_000, seed=1,
                     as_of: dt.datetime = dt.datetime(2026, 12, 1),
                     partitions: int | None = None) -> DataFrame:
    """Login log: user 1 on every 100,000th row, else a uniform user
    2..employees; a login day in 2000-01-01..2009-12-29; notes on every 25th row."""
    user = gen_rare_value("n", 100_000, 1, gen_int("n", 2, employees, seed, "user"))
    login = gen_date("n", LOGIN_ANCHOR, 3650, seed, "login").cast("timestamp_ntz")
    notes = gen_sparse("n", 25, gen_text("n", 50, 1009, seed, "notes"))
    return _rows(spark, n, partitions).select(
        F.col("n").alias("log_id"), user.cast("long").alias("employee_id"),
        login.alias("last_login"),
        notes.alias("notes"), F.lit(as_of).cast("timestamp_ntz").alias("created_date"),
        F.lit(None).cast("timestamp_ntz").alias("modified_date"))


def gen_star_products(spark: SparkSession, n: int = 1_000, seed=1,
                      partitions: int | None = None) -> DataFrame:
    """Star product dimension: 'Product <n>', cyclic categories, uniform price."""
    return _rows(spark, n, partitions).select(
        F.col("n").alias("product_id"),
        F.concat(F.lit("Product "), F.col("n").cast("string")).alias("product_name"),
        gen_cycle("n", PRODUCT_CATEGORIES).alias("category"),
        gen_money("n", seed, "price", kind="uniform").alias("price"))


def gen_star_customers(spark: SparkSession, n: int = 1_000,
                       partitions: int | None = None) -> DataFrame:
    """Star customer dimension in four cyclic regions."""
    return _rows(spark, n, partitions).select(
        F.col("n").alias("customer_id"),
        F.concat(F.lit("CustomerFirst"), F.col("n").cast("string")).alias("first_name"),
        F.concat(F.lit("CustomerLast"), F.col("n").cast("string")).alias("last_name"),
        gen_cycle("n", REGIONS).alias("region"))


def gen_star_sales(spark: SparkSession, n: int = 10_000, products: int = 1_000,
                   customers: int = 1_000, seed=1, as_of: dt.date = dt.date(2026, 12, 31),
                   partitions: int | None = None) -> DataFrame:
    """Sales fact with valid keys, a day in the 365 days up to ``as_of``, a
    quantity 1..5 and an amount independent of the quantity."""
    return _rows(spark, n, partitions).select(
        F.col("n").alias("sale_id"),
        gen_int("n", 1, products, seed, "product").alias("product_id"),
        gen_int("n", 1, customers, seed, "customer").alias("customer_id"),
        gen_date("n", as_of, 364, seed, "day", backwards=True).alias("sale_date"),
        gen_int("n", 1, 5, seed, "quantity").cast("int").alias("quantity"),
        gen_money("n", seed, "amount").alias("total_amount"))
