"""Declared schemas of the input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file written with a different type fails at read time rather than later.
Timestamps carry no time zone; money is decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

EMPLOYEE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("permission_level", T.IntegerType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

EMPLOYEE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("last_login", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("modified_date", T.TimestampNTZType()),
])

LOG_DELIVERIES = T.StructType([
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("last_login", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

RPC_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("query_hash", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("duration_ms", MONEY),
    T.StructField("parameter", T.StringType()),
    T.StructField("client_app_name", T.StringType()),
    T.StructField("database_id", T.IntegerType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("is_system", T.BooleanType()),
    T.StructField("connection_reset_option", T.StringType()),
])

WH_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", MONEY),
])

STAR_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
])

STAR_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

STAR_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", MONEY),
])

ADVICE_COLUMN = T.StructType([
    T.StructField("column_id", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_usage", T.StringType()),
])

INDEX_ADVICE = T.StructType([
    T.StructField("index_handle", T.LongType()),
    T.StructField("database_id", T.IntegerType()),
    T.StructField("statement", T.StringType()),
    T.StructField("columns", T.ArrayType(ADVICE_COLUMN)),
])

INDEX_GROUPS = T.StructType([
    T.StructField("index_group_handle", T.LongType()),
    T.StructField("index_handle", T.LongType()),
])

PARAM_LIST = T.StructType([
    T.StructField("id", T.LongType()),
])

TABLES = {
    "employee": EMPLOYEE,
    "employee_log": EMPLOYEE_LOG,
    "log_deliveries": LOG_DELIVERIES,
    "rpc_events": RPC_EVENTS,
    "wh_products": WH_PRODUCTS,
    "star_products": STAR_PRODUCTS,
    "star_customers": STAR_CUSTOMERS,
    "star_sales": STAR_SALES,
    "index_advice": INDEX_ADVICE,
    "index_groups": INDEX_GROUPS,
    "param_list": PARAM_LIST,
}
