"""Jobs over the warehouse product table: repricing cheap products, staging
them in a session-private table, copy-back, joins with the stage, scratch
tables, key and type checks, numbering and unions."""

from __future__ import annotations

import string
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.operators import constraints as cons
from quarry.operators import relational as rel
from quarry.operators.numbering import number_scanned_rows
from quarry.session import RunSpace
from quarry.sources import catalog
from quarry.sources.staging import ScratchTable, StagingTable
from quarry.sources.tables import read_table, with_arrival_order

# Category renames applied when products are repriced, in match order, and
# the category every other value (NULL included) gets.
CATEGORY_MAP = [("Video Games", "Gaming"), ("Sports Cards", "Collectibles")]
CATEGORY_DEFAULT = "Retro Media"
# The literal row the staging flow adds to the stage.
LITERAL_STAGE_ROW = (1, "Gaming", Decimal("42.42"))

STAGE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", schemas.MONEY),
])


def remap_category(column: str = "product_category", mapping=CATEGORY_MAP,
                   default: str = CATEGORY_DEFAULT) -> Column:
    """The repricing category: exact matches renamed in order, everything
    else (NULL included) the default."""
    return rel.case_when([(F.col(column) == F.lit(old), new) for old, new in mapping], default)


def reprice(products: DataFrame, below: str = "50", factor: str = "1.10",
            mapping=CATEGORY_MAP, default: str = CATEGORY_DEFAULT) -> DataFrame:
    """Products priced below ``below``: id, remapped category and price times
    ``factor``, rounded half away from zero to cents. NULL prices drop out.
    ``below`` and ``factor`` are decimal texts, so no binary float enters
    the money arithmetic."""
    factor_value = F.lit(factor).cast(T.DecimalType(10, max(len(factor.partition(".")[2]), 0)))
    new_price = F.round(F.col("price") * factor_value, 2)
    return (products.where(F.col("price") < F.lit(below).cast(schemas.MONEY))
                    .select("product_id",
                            remap_category("product_category", mapping, default)
                            .alias("product_category"),
                            new_price.cast(schemas.MONEY).alias("price")))


def _stage_name(prefix: str) -> str:
    """A view name no other job of the session uses at the same time."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _literal_row(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([LITERAL_STAGE_ROW], STAGE_SCHEMA)


def reprice_products(spark: SparkSession, root: str) -> DataFrame:
    """Products priced below 50, category remapped, price raised ten percent."""
    return reprice(read_table(spark, root, "wh_products"))


_REPRICE_SELECT = """
SELECT product_id,
       CASE WHEN product_category = 'Video Games' THEN 'Gaming'
            WHEN product_category = 'Sports Cards' THEN 'Collectibles'
            ELSE 'Retro Media' END AS product_category,
       CAST(round(price * 1.10, 2) AS DECIMAL(18,2)) AS price
FROM wh_products WHERE price < 50
"""
REPRICE_PRODUCTS_SQL = _REPRICE_SELECT
_STAGE_SQL = f"({_REPRICE_SELECT} UNION ALL SELECT 1, 'Gaming', 42.42)"


def text_equals(spark: SparkSession, root: str, value: str = "Video Games") -> DataFrame:
    """Products whose category equals ``value`` exactly (same code points)."""
    products = read_table(spark, root, "wh_products")
    return (products.where(rel.text_equals("product_category", value))
                    .select("product_id", "product_name", "product_category"))


TEXT_EQUALS_SQL = """
SELECT product_id, product_name, product_category FROM wh_products
WHERE product_category = 'Video Games'
"""


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its category remapped by ordered conditions."""
    products = read_table(spark, root, "wh_products")
    return products.select("product_id", "product_category", remap_category().alias("new_category"))


CASE_WHEN_SQL = """
SELECT product_id, product_category,
       CASE WHEN product_category = 'Video Games' THEN 'Gaming'
            WHEN product_category = 'Sports Cards' THEN 'Collectibles'
            ELSE 'Retro Media' END AS new_category
FROM wh_products
"""

# The narrower schema products are checked against, in declared order.
NARROW_PRODUCT_SPEC = [
    ("product_id", cons.int_overflow(32)),
    ("product_name", cons.text_too_long(12)),
    ("product_category", cons.text_too_long(11)),
    ("price", cons.decimal_overflow(4, 2)),
]


def type_conform(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with values that do not fit int, varchar(12), varchar(11)
    and decimal(4,2), with the failing column names."""
    products = read_table(spark, root, "wh_products")
    return cons.conform_violations(products, NARROW_PRODUCT_SPEC)


TYPE_CONFORM_SQL = """
SELECT * FROM (
  SELECT product_id, product_name, product_category, price,
         list_filter([
           CASE WHEN product_id < -2147483648 OR product_id > 2147483647 THEN 'product_id' END,
           CASE WHEN length(product_name) > 12 THEN 'product_name' END,
           CASE WHEN length(product_category) > 11 THEN 'product_category' END,
           CASE WHEN abs(price) >= 100 THEN 'price' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM wh_products)
WHERE len(bad_columns) > 0
"""


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated product ids of the batch, and ids already stored."""
    batch = read_table(spark, root, "wh_products")
    stored = read_table(spark, root, "star_products")
    return cons.key_violations(batch, "product_id", stored).select("key_value", "reason", "n_rows")


PRIMARY_KEY_CHECK_SQL = """
SELECT NULL::BIGINT AS key_value, 'null_key' AS reason, count(*) AS n_rows
FROM wh_products WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT product_id, 'duplicate_in_batch', count(*) FROM wh_products
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT product_id, 'exists_in_table', count(*) FROM wh_products
WHERE product_id IN (SELECT product_id FROM star_products) GROUP BY product_id
"""


def row_number_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Every product row numbered 1..N in no particular order."""
    products = with_arrival_order(read_table(spark, root, "wh_products"))
    return number_scanned_rows(products).select(
        "rn", "product_id", "product_name", "product_category", "price")


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Star products followed by warehouse products, matched by position."""
    star = read_table(spark, root, "star_products")
    wh = read_table(spark, root, "wh_products")
    return rel.union_all(star, wh)


UNION_ALL_SQL = """
SELECT product_id, product_name, category, price FROM star_products
UNION ALL SELECT product_id, product_name, product_category, price FROM wh_products
"""


def insert_values(spark: SparkSession, root: str) -> DataFrame:
    """Stage the products (id, category, price) in a table and append the
    literal row; returns the table read back."""
    space = RunSpace(spark, "insert_values")
    table = space.table("staged_products")
    catalog.create_table(spark, table, STAGE_SCHEMA)
    products = read_table(spark, root, "wh_products")
    catalog.insert_select(products.select("product_id", "product_category", "price"), table)
    catalog.insert_values(spark, table, STAGE_SCHEMA.names, [LITERAL_STAGE_ROW])
    return spark.table(table)


INSERT_VALUES_SQL = """
SELECT product_id, product_category, price FROM wh_products
UNION ALL SELECT 1, 'Gaming', 42.42
"""


def insert_partial(spark: SparkSession, root: str) -> DataFrame:
    """A copy of the star products plus the cheap warehouse products, which
    supply id, category and price only, so their names are NULL."""
    space = RunSpace(spark, "insert_partial")
    table = space.table("products")
    catalog.select_into(read_table(spark, root, "star_products"), table)
    cheap = (read_table(spark, root, "wh_products").where(F.col("price") < F.lit(50))
             .select("product_id", "product_category", "price"))
    catalog.insert_partial(cheap, table, ["product_id", "category", "price"])
    return spark.table(table)


INSERT_PARTIAL_SQL = """
SELECT product_id, product_name, category, price FROM star_products
UNION ALL SELECT product_id, NULL, product_category, price FROM wh_products WHERE price < 50
"""


def temp_table(spark: SparkSession, root: str) -> DataFrame:
    """Repriced cheap products kept in a session-private staging table with
    the literal row appended, read back; the stage is then dropped.

    The read-back is checkpointed first, so the result outlives the stage.
    """
    with StagingTable(spark, _stage_name("temp_products"), STAGE_SCHEMA) as stage:
        stage.append(reprice(read_table(spark, root, "wh_products")))
        stage.append(_literal_row(spark))
        result = stage.read().checkpoint(eager=True)
    return result


TEMP_TABLE_SQL = f"SELECT * FROM {_STAGE_SQL}"


def staged_join(spark: SparkSession, root: str) -> DataFrame:
    """Products joined on product id to the session's staged repriced rows."""
    products = read_table(spark, root, "wh_products")
    with StagingTable(spark, _stage_name("staged_products"), STAGE_SCHEMA) as stage:
        stage.append(reprice(products))
        stage.append(_literal_row(spark))
        staged = stage.read()
        joined = (products.join(staged, products["product_id"] == staged["product_id"], "inner")
                  .select(products["product_name"], staged["product_category"]))
        result = joined.checkpoint(eager=True)
    return result


STAGED_JOIN_SQL = f"""
SELECT p.product_name, s.product_category
FROM wh_products p JOIN {_STAGE_SQL} s ON p.product_id = s.product_id
"""


def warehouse_stage_reprice(spark: SparkSession, root: str) -> DataFrame:
    """The whole staging flow: stage repriced cheap products privately, add
    the literal row, copy the stage back into the products table (names
    NULL), join the products to the stage, and round-trip a uniquely named
    scratch table."""
    space = RunSpace(spark, "warehouse_stage_reprice")
    products_table = space.table("products")
    catalog.select_into(read_table(spark, root, "wh_products"), products_table)
    with StagingTable(spark, f"stage_{space.database}", STAGE_SCHEMA) as stage:
        stage.append(reprice(spark.table(products_table)))
        stage.append(_literal_row(spark))
        staged = stage.read()
        catalog.insert_partial(staged, products_table, ["product_id", "product_category", "price"])
        products = spark.table(products_table)
        joined = (products.join(staged, products["product_id"] == staged["product_id"], "inner")
                  .select(products["product_name"], staged["product_category"]))
        result = joined.checkpoint(eager=True)
    with ScratchTable(spark, f"`{space.database}`", STAGE_SCHEMA) as scratch:
        scratch.insert_values([LITERAL_STAGE_ROW])
        if scratch.read().count() != 1:
            raise RuntimeError("scratch table round trip lost its row")
    return result


WAREHOUSE_STAGE_REPRICE_SQL = f"""
WITH s AS {_STAGE_SQL},
p AS (SELECT product_id, product_name FROM wh_products
      UNION ALL SELECT product_id, NULL FROM s)
SELECT p.product_name, s.product_category FROM p JOIN s ON p.product_id = s.product_id
"""


PRODUCT_CATEGORIES = ["Video Games", "Sports Cards", "VHS"]


def tidy_category(column: str = "product_category") -> tuple[Column, Column]:
    """The category in its usual spelling, white space around it and the case of A-Z
    ignored, and whether it is one of PRODUCT_CATEGORIES. Others stay as delivered."""
    def fold(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    plain = fold(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    known = F.coalesce(*(F.when(plain == fold(F.lit(c)), F.lit(c)) for c in PRODUCT_CATEGORIES))
    return F.coalesce(known, F.col(column)), known.isNotNull()


def resolve_products(products: DataFrame) -> DataFrame:
    """One row per product_id with its status, its delivered rows and, if it is sound,
    its values.

    The status is the first that applies of no_id, conflict (rows that differ once
    categories are tidied), bad_category and ok. Equal rows are counted together before
    the rows of an id meet, so an id that comes very often is no burden.
    """
    category, valid = tidy_category()
    distinct = (products.select("product_id", "product_name", category.alias("category"), "price",
                                valid.alias("valid"))
                .groupBy("product_id", "product_name", "category", "price", "valid")
                .agg(F.count(F.lit(1)).alias("n_rows")))
    per_id = distinct.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n_rows").alias("n_rows"),
        F.min(F.struct("valid", "product_name", "category", "price")).alias("row"))
    status = (F.when(F.col("product_id").isNull(), "no_id").when(F.col("variants") > 1, "conflict")
              .when(~F.col("row.valid"), "bad_category").otherwise("ok"))
    return per_id.withColumn("status", status).select(
        "product_id", "status", "n_rows",
        *(F.when(F.col("status") == "ok", F.col(f"row.{c}")).alias(c)
          for c in ["product_name", "category", "price"]))


def build_product_dimension(products: DataFrame, space: RunSpace) -> DataFrame:
    """Write the sound products to the table ``product_dimension`` and the delivered
    rows of all others, with their status, to ``product_quarantine``.

    Returns the outcome per product_id, which is decided and written once, first.
    """
    outcome = catalog.select_into(resolve_products(products), space.table("product_outcome"))
    catalog.select_into(outcome.where("status = 'ok'").select(*schemas.STAR_PRODUCTS.names),
                        space.table("product_dimension"))
    unsound = outcome.where("status <> 'ok' AND product_id IS NOT NULL").select("product_id", "status")
    quarantined = (products.where("product_id IS NOT NULL").join(unsound, "product_id")
                   .unionByName(products.where("product_id IS NULL").withColumn("status", F.lit("no_id"))))
    catalog.select_into(quarantined, space.table("product_quarantine"))
    return outcome


def product_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """A product dimension from the warehouse's keyless product table."""
    return build_product_dimension(read_table(spark, root, "wh_products"),
                                   RunSpace(spark, "product_dimension_build"))


PRODUCT_DIMENSION_BUILD_SQL = r"""
WITH plain AS (
  SELECT *, translate(regexp_replace(product_category, '^\s+|\s+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM wh_products),
tidy AS (
  SELECT product_id, product_name, price,
         CASE folded WHEN 'video games' THEN 'Video Games' WHEN 'sports cards' THEN 'Sports Cards'
                     WHEN 'vhs' THEN 'VHS' ELSE product_category END AS category,
         coalesce(folded IN ('video games', 'sports cards', 'vhs'), false) AS valid
  FROM plain),
variants AS (SELECT *, count(*) AS n FROM tidy GROUP BY ALL),
outcome AS (
  SELECT product_id, sum(n)::BIGINT AS n_rows, any_value(product_name) AS product_name,
         any_value(category) AS category, any_value(price) AS price,
         CASE WHEN product_id IS NULL THEN 'no_id' WHEN count(*) > 1 THEN 'conflict'
              WHEN NOT bool_and(valid) THEN 'bad_category' ELSE 'ok' END AS status
  FROM variants GROUP BY product_id)
SELECT product_id, status, n_rows, CASE WHEN status = 'ok' THEN product_name END AS product_name,
       CASE WHEN status = 'ok' THEN category END AS category, CASE WHEN status = 'ok' THEN price END AS price
FROM outcome
"""
