"""Jobs over the star schema: sale arithmetic and date functions, name
building, the customer-by-category grid, typed table creation, positional
appends and the key-checked load of dimensions and fact."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import schemas
from quarry import functions as qf
from quarry.operators import relational as rel
from quarry.operators.affinity import item_affinity
from quarry.session import RunSpace
from quarry.sources import catalog
from quarry.sources.tables import read_table

# Anchor day for the signed day offsets of sales.
OFFSET_ANCHOR = dt.date(2026, 7, 1)


def arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Exact integer and decimal arithmetic on sales; NULL operands give NULL."""
    sales = read_table(spark, root, "star_sales")
    return sales.select(
        "sale_id",
        (F.col("total_amount") * F.col("quantity")).alias("line_total"),
        (-F.col("total_amount")).alias("negated"),
        (F.col("total_amount") - F.lit(10)).alias("amount_minus_ten"),
        (F.col("quantity") + F.lit(1)).alias("qty_plus_one"))


ARITHMETIC_SQL = """
SELECT sale_id, total_amount * quantity AS line_total, -total_amount AS negated,
       total_amount - 10 AS amount_minus_ten, quantity + 1 AS qty_plus_one
FROM star_sales
"""


def _day_offset():
    return qf.days_between(F.lit(OFFSET_ANCHOR), F.col("sale_date"))


def math_modulo(spark: SparkSession, root: str) -> DataFrame:
    """Signed day offset of each sale from 2026-07-01 and its remainder mod 7
    with the sign of the dividend."""
    sales = read_table(spark, root, "star_sales")
    offset = _day_offset()
    return sales.select("sale_id", offset.alias("day_offset"),
                        qf.math_modulo(offset, 7).alias("offset_mod_7"))


MATH_MODULO_SQL = """
SELECT sale_id, CAST(datediff('day', DATE '2026-07-01', sale_date) AS INTEGER) AS day_offset,
       CAST(datediff('day', DATE '2026-07-01', sale_date) % 7 AS INTEGER) AS offset_mod_7
FROM star_sales
"""


def math_abs(spark: SparkSession, root: str) -> DataFrame:
    """Absolute day offset (64-bit, cannot overflow) and absolute negated amount."""
    sales = read_table(spark, root, "star_sales")
    return sales.select("sale_id", qf.math_abs(_day_offset(), widen=True).alias("abs_offset"),
                        qf.math_abs(-F.col("total_amount")).alias("abs_amount"))


MATH_ABS_SQL = """
SELECT sale_id, abs(CAST(datediff('day', DATE '2026-07-01', sale_date) AS BIGINT)) AS abs_offset,
       abs(-total_amount) AS abs_amount
FROM star_sales
"""


def date_add_days(spark: SparkSession, root: str) -> DataFrame:
    """Sale day plus and minus quantity * 1.5 days, the fraction dropped toward zero."""
    sales = read_table(spark, root, "star_sales")
    days = F.col("quantity") * F.lit(1.5)
    return sales.select("sale_id", qf.date_add_days("sale_date", days).alias("due_at"),
                        qf.date_add_days("sale_date", -days).alias("back_at"))


DATE_ADD_DAYS_SQL = """
SELECT sale_id,
       CAST(sale_date AS TIMESTAMP) + to_days(CAST(trunc(quantity * 1.5) AS INTEGER)) AS due_at,
       CAST(sale_date AS TIMESTAMP) + to_days(CAST(trunc(-quantity * 1.5) AS INTEGER)) AS back_at
FROM star_sales
"""


def str_replicate(spark: SparkSession, root: str) -> DataFrame:
    """One star per unit sold."""
    sales = read_table(spark, root, "star_sales")
    return sales.select("sale_id", qf.str_replicate("*", F.col("quantity")).alias("stars"))


STR_REPLICATE_SQL = "SELECT sale_id, repeat('*', quantity) AS stars FROM star_sales"


def str_concat(spark: SparkSession, root: str) -> DataFrame:
    """Full names where a NULL part counts as empty text."""
    customers = read_table(spark, root, "star_customers")
    return customers.select("customer_id",
                            qf.str_concat("first_name", F.lit(" "), "last_name").alias("full_name"))


STR_CONCAT_SQL = """
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM star_customers
"""


def str_plus(spark: SparkSession, root: str) -> DataFrame:
    """Full names where any NULL part makes the name NULL."""
    customers = read_table(spark, root, "star_customers")
    return customers.select("customer_id",
                            qf.str_plus("first_name", F.lit(" "), "last_name").alias("full_name"))


STR_PLUS_SQL = "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM star_customers"


def cross_join(spark: SparkSession, root: str) -> DataFrame:
    """Every customer paired with every distinct product category (NULL
    counted once): the grid a sales report fills in."""
    customers = read_table(spark, root, "star_customers").select("customer_id", "region")
    categories = read_table(spark, root, "star_products").select("category").distinct()
    return rel.cross_join(customers, categories).select("customer_id", "region", "category")


CROSS_JOIN_SQL = """
SELECT c.customer_id, c.region, p.category
FROM star_customers c CROSS JOIN (SELECT DISTINCT category FROM star_products) p
"""


def create_table(spark: SparkSession, root: str) -> DataFrame:
    """Create an empty typed product table, load the star products into it
    and read it back."""
    space = RunSpace(spark, "create_table")
    table = space.table("products")
    created = catalog.create_table(spark, table, schemas.STAR_PRODUCTS, not_null=["product_id"])
    if not created.isEmpty():
        raise RuntimeError(f"{table} was not created empty")
    catalog.insert_select(read_table(spark, root, "star_products"), table)
    return spark.table(table)


CREATE_TABLE_SQL = "SELECT * FROM star_products"

SALES_INSERT_COLUMNS = ["sale_id", "customer_id", "product_id", "sale_date", "quantity",
                        "total_amount"]


def insert_select(spark: SparkSession, root: str) -> DataFrame:
    """Two positional appends of the sales (before 2026-07-01, then the rest)
    into an empty table through an explicit column list."""
    space = RunSpace(spark, "insert_select")
    table = space.table("sales")
    catalog.create_table(spark, table, schemas.STAR_SALES)
    sales = read_table(spark, root, "star_sales").select(*SALES_INSERT_COLUMNS)
    early = F.coalesce(F.col("sale_date") < F.lit(OFFSET_ANCHOR), F.lit(False))
    catalog.insert_select(sales.where(early), table, SALES_INSERT_COLUMNS)
    catalog.insert_select(sales.where(~early), table, SALES_INSERT_COLUMNS)
    return spark.table(table)


INSERT_SELECT_SQL = "SELECT * FROM star_sales"


def star_violations(products: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """(table_name, key_value, rule) for every key violation of the star load.

    Null keys and orphans are reported once per row, a repeated key once.
    """
    def violations(df: DataFrame, table: str, key: str, rule: Column) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), rule.alias("rule"))

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return violations(per_key.where("n > 1"), table, key, F.lit("duplicate_key"))

    def flag(parent: DataFrame, key: str, name: str) -> DataFrame:
        return parent.select(key, F.lit(True).alias(name)).where(F.col(key).isNotNull()).distinct()

    sale_rules = F.array_compact(F.array(
        F.when(F.col("sale_id").isNull(), "null_key"),
        F.when(F.col("product_id").isNotNull() & F.col("has_product").isNull(), "orphan_product"),
        F.when(F.col("customer_id").isNotNull() & F.col("has_customer").isNull(), "orphan_customer")))
    per_sale = (sales.select("sale_id", "product_id", "customer_id")
                .join(flag(products, "product_id", "has_product"), "product_id", "left")
                .join(flag(customers, "customer_id", "has_customer"), "customer_id", "left"))
    found = [violations(per_sale, "star_sales", "sale_id", F.explode(sale_rules)),
             repeated(sales, "star_sales", "sale_id")]
    for df, table, key in [(products, "star_products", "product_id"),
                           (customers, "star_customers", "customer_id")]:
        found += [repeated(df, table, key),
                  violations(df.where(F.col(key).isNull()), table, key, F.lit("null_key"))]
    return reduce(DataFrame.unionByName, found)


def load_star_schema(products: DataFrame, customers: DataFrame, sales: DataFrame,
                     space: RunSpace) -> DataFrame:
    """Load the star tables of ``space``, creating those that don't exist.

    All keys are checked first, within the given tables and not against rows stored
    before. A dimension is written only if it has no violation,
    the fact only if it has none and both dimensions were written; other tables stay
    as they were. Returns every violation.
    """
    spark = products.sparkSession
    for name, schema, key in [("star_products", schemas.STAR_PRODUCTS, "product_id"),
                              ("star_customers", schemas.STAR_CUSTOMERS, "customer_id"),
                              ("star_sales", schemas.STAR_SALES, "sale_id")]:
        if not catalog.table_exists(spark, space.table(name)):
            catalog.create_table(spark, space.table(name), schema, not_null=[key])
    violations = catalog.select_into(star_violations(products, customers, sales),
                                     space.table(f"load_violations_{uuid.uuid4().hex[:12]}"))
    rejected = {r["table_name"] for r in violations.select("table_name").distinct().collect()}
    for name, df in [("star_products", products), ("star_customers", customers)]:
        if name not in rejected:
            catalog.insert_select(df, space.table(name))
    if not rejected:
        catalog.insert_select(sales, space.table("star_sales"))
    return violations


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Check the keys of the delivered star tables and load those that are sound,
    dimensions before the fact. Returns every violation."""
    products, customers, sales = (read_table(spark, root, name) for name in
                                  ["star_products", "star_customers", "star_sales"])
    return load_star_schema(products, customers, sales, RunSpace(spark, "star_schema_load"))


STAR_SCHEMA_LOAD_SQL = """
SELECT 'star_products' AS table_name, product_id AS key_value, 'duplicate_key' AS rule
FROM star_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'star_products', product_id, 'null_key' FROM star_products WHERE product_id IS NULL
UNION ALL SELECT 'star_customers', customer_id, 'duplicate_key'
FROM star_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'star_customers', customer_id, 'null_key' FROM star_customers WHERE customer_id IS NULL
UNION ALL SELECT 'star_sales', sale_id, 'duplicate_key'
FROM star_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
UNION ALL SELECT 'star_sales', sale_id, 'null_key' FROM star_sales WHERE sale_id IS NULL
UNION ALL SELECT 'star_sales', sale_id, 'orphan_product' FROM star_sales s
WHERE product_id IS NOT NULL AND NOT EXISTS (FROM star_products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'star_sales', sale_id, 'orphan_customer' FROM star_sales s
WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM star_customers c WHERE c.customer_id = s.customer_id)
"""


def sales_grid(spark: SparkSession, root: str) -> DataFrame:
    """Sales count and amount for every (region, category) cell, zero cells
    included: the customer-region by product-category grid filled in.

    Sales are aggregated per (customer, product) first, so the joins with the
    dimensions see one row per pair; sales with a NULL or unknown key drop out.
    The grid is the product of the distinct regions and categories, each a
    small, counted side.
    """
    sales = read_table(spark, root, "star_sales")
    customers = read_table(spark, root, "star_customers").select("customer_id", "region")
    products = read_table(spark, root, "star_products").select("product_id", "category")
    pairs = (sales.groupBy("customer_id", "product_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    cells = (pairs.join(customers, "customer_id").join(products, "product_id")
             .groupBy("region", "category")
             .agg(F.sum("n").alias("n_sales"), F.sum("amount").alias("total_amount")))
    grid = rel.cross_join(customers.select("region").distinct(),
                          products.select("category").distinct())
    filled = grid.join(cells, grid["region"].eqNullSafe(cells["region"])
                       & grid["category"].eqNullSafe(cells["category"]), "left")
    return filled.select(grid["region"], grid["category"],
                         F.coalesce(cells["n_sales"], F.lit(0)).cast("long").alias("n_sales"),
                         F.coalesce(cells["total_amount"], F.lit(0).cast("decimal(28,2)"))
                         .alias("total_amount"))


SALES_GRID_SQL = """
WITH cells AS (
  SELECT c.region, p.category, count(*) AS n_sales, sum(s.total_amount) AS total_amount
  FROM star_sales s JOIN star_customers c ON c.customer_id = s.customer_id
  JOIN star_products p ON p.product_id = s.product_id GROUP BY c.region, p.category),
grid AS (SELECT r.region, k.category FROM (SELECT DISTINCT region FROM star_customers) r
         CROSS JOIN (SELECT DISTINCT category FROM star_products) k)
SELECT g.region, g.category, coalesce(c.n_sales, 0) AS n_sales,
       coalesce(c.total_amount, 0) AS total_amount
FROM grid g LEFT JOIN cells c
  ON g.region IS NOT DISTINCT FROM c.region AND g.category IS NOT DISTINCT FROM c.category
"""


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per calendar month and product category: sales, units and amount.

    Sales are summed per (month, product) before the join with the product
    dimension, so the join sees one row per pair. Sales with a NULL or
    unknown product, or no date, drop out; a NULL quantity adds no units.
    """
    sales = read_table(spark, root, "star_sales").where(F.col("sale_date").isNotNull())
    products = read_table(spark, root, "star_products").select("product_id", "category")
    per_product = (sales.groupBy(F.trunc("sale_date", "month").alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"),
                        F.sum("total_amount").alias("amount")))
    return (per_product.join(products, "product_id")
            .groupBy("month", "category")
            .agg(F.sum("n").alias("n_sales"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.sum("amount").alias("total_amount")))


MONTHLY_SALES_SQL = """
SELECT date_trunc('month', s.sale_date)::DATE AS month, p.category, count(*) AS n_sales,
       coalesce(sum(s.quantity), 0) AS units, sum(s.total_amount) AS total_amount
FROM star_sales s JOIN star_products p ON p.product_id = s.product_id
WHERE s.sale_date IS NOT NULL
GROUP BY 1, 2
"""


def top_customers_by_region(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest sales amount in each region
    (NULL region a group of its own), ranked 1..k, ties by customer id.

    Sales are first summed per customer. ``row_number() <= k`` is planned
    with a partial group limit before the shuffle, so each region sends at
    most k rows per map task however many customers it has.
    """
    sales = read_table(spark, root, "star_sales").where(F.col("customer_id").isNotNull())
    customers = read_table(spark, root, "star_customers").select("customer_id", "region")
    per_customer = (sales.groupBy("customer_id")
                    .agg(F.sum("total_amount").alias("total_amount"),
                         F.count(F.lit(1)).alias("n_sales")))
    joined = per_customer.join(customers, "customer_id")
    w = Window.partitionBy("region").orderBy(F.col("total_amount").desc_nulls_last(),
                                             F.col("customer_id"))
    return (joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region", "rank", "customer_id", "total_amount", "n_sales"))


TOP_CUSTOMERS_BY_REGION_SQL = """
SELECT region, rank, customer_id, total_amount, n_sales FROM (
  SELECT c.region, t.customer_id, t.total_amount, t.n_sales,
         row_number() OVER (PARTITION BY c.region
                            ORDER BY t.total_amount DESC NULLS LAST, t.customer_id) AS rank
  FROM (SELECT customer_id, sum(total_amount) AS total_amount, count(*) AS n_sales
        FROM star_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) t
  JOIN star_customers c ON c.customer_id = t.customer_id)
WHERE rank <= 5
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months."""
    known = read_table(spark, root, "star_customers").select("customer_id")
    months = (read_table(spark, root, "star_sales").where(F.col("sale_date").isNotNull())
              .join(known, "customer_id", "left_semi")
              .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount")))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = (months.join(first, "customer_id").groupBy("cohort_month", since)
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount")))
    # One row per pair of months from here on.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        F.col("amount").cast("decimal(28,2)").alias("amount"))


CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', sale_date) AS month, coalesce(total_amount, 0) AS amount
           FROM star_sales WHERE sale_date IS NOT NULL
           AND customer_id IN (SELECT customer_id FROM star_customers)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / CAST(cohort_size AS DOUBLE) AS retention,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM s JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than chance
    would have it: the base of offers and bundles."""
    sales = (read_table(spark, root, "star_sales")
             .join(read_table(spark, root, "star_products"), "product_id", "left_semi")
             .join(read_table(spark, root, "star_customers"), "customer_id", "left_semi"))
    return item_affinity(sales, "customer_id", "product_id").toDF(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both", "lift")


PRODUCT_AFFINITY_SQL = """
WITH s AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM star_sales
           WHERE product_id IN (SELECT product_id FROM star_products)
           AND customer_id IN (SELECT customer_id FROM star_customers)),
n AS (SELECT p, count(*) AS n FROM s GROUP BY p),
pairs AS (SELECT a.p AS a, b.p AS b, count(*) AS n FROM s a JOIN s b ON a.c = b.c AND a.p < b.p GROUP BY ALL)
SELECT a AS product_a, b AS product_b, x.n AS customers_a, y.n AS customers_b, pairs.n AS customers_both,
       pairs.n * (SELECT count(DISTINCT c) FROM s) / CAST(x.n * y.n AS DOUBLE) AS lift
FROM pairs JOIN n x ON x.p = a JOIN n y ON y.p = b
"""
