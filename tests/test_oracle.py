"""Every job with reference SQL returns what DuckDB returns for that SQL,
on the sf0.01 tables and on the copy with NULLs and repeated keys."""

from __future__ import annotations

import pytest

from quarry.plans import advice, login, login_loading, star, trace, users, warehouse
from quarry.streaming import capture, sessions, stats, upsert
from tests.oracle import check, duck

# (job, reference SQL, rows must come in the SQL's order)
CASES = {
    "login_report": (login.login_report, login.LOGIN_REPORT_SQL, False),
    "table_scan": (login.table_scan, login.TABLE_SCAN_SQL, False),
    "project_alias": (login.project_alias, login.PROJECT_ALIAS_SQL, False),
    "point_lookup": (login.point_lookup, login.POINT_LOOKUP_SQL, False),
    "range_filter": (login.range_filter, login.RANGE_FILTER_SQL, False),
    "top_n": (login.top_n, login.TOP_N_SQL, False),
    "null_predicate": (login.null_predicate, login.NULL_PREDICATE_SQL, False),
    "str_substring": (login.str_substring_job, login.STR_SUBSTRING_SQL, False),
    "scalar_subquery": (login.scalar_subquery, login.SCALAR_SUBQUERY_SQL, False),
    "cte_chain": (login.cte_chain, login.CTE_CHAIN_SQL, False),
    "inner_join": (login.inner_join, login.INNER_JOIN_SQL, False),
    "order_by": (login.order_by, login.ORDER_BY_SQL, True),
    "row_number_ordered": (login.row_number_ordered, login.ROW_NUMBER_ORDERED_SQL, False),
    "selectivity_profile": (login.selectivity_profile, login.SELECTIVITY_PROFILE_SQL, False),
    "level_selectivity": (login.level_selectivity, login.LEVEL_SELECTIVITY_SQL, False),
    "parameter_sweep": (login.parameter_sweep, login.PARAMETER_SWEEP_SQL, False),
    "identity_assign": (login_loading.identity_assign, login_loading.IDENTITY_ASSIGN_SQL, False),
    "default_fill": (login_loading.default_fill, login_loading.DEFAULT_FILL_SQL, False),
    "not_null_check": (login_loading.not_null_check, login_loading.NOT_NULL_CHECK_SQL, False),
    "foreign_key_check": (login_loading.foreign_key_check, login_loading.FOREIGN_KEY_CHECK_SQL, False),
    "login_log_load": (login_loading.login_log_load, login_loading.LOGIN_LOG_LOAD_SQL, False),
    "login_log_upsert": (login_loading.login_log_upsert, login_loading.LOGIN_LOG_UPSERT_SQL, False),
    "select_into": (login_loading.select_into, login_loading.SELECT_INTO_SQL, False),
    "replace_table": (login_loading.replace_table, login_loading.REPLACE_TABLE_SQL, False),
    "reset_dataset": (login_loading.reset_dataset, login_loading.RESET_DATASET_SQL, False),
    "covering_copy": (login_loading.covering_copy, login_loading.COVERING_COPY_SQL, False),
    "lookup_index_compare": (login_loading.lookup_index_compare,
                             login_loading.LOOKUP_INDEX_COMPARE_SQL, False),
    "filtered_lookup": (login_loading.filtered_lookup, login_loading.FILTERED_LOOKUP_SQL, False),
    "reprice_products": (warehouse.reprice_products, warehouse.REPRICE_PRODUCTS_SQL, False),
    "text_equals": (warehouse.text_equals, warehouse.TEXT_EQUALS_SQL, False),
    "case_when": (warehouse.case_when, warehouse.CASE_WHEN_SQL, False),
    "type_conform": (warehouse.type_conform, warehouse.TYPE_CONFORM_SQL, False),
    "primary_key_check": (warehouse.primary_key_check, warehouse.PRIMARY_KEY_CHECK_SQL, False),
    "union_all": (warehouse.union_all, warehouse.UNION_ALL_SQL, False),
    "insert_values": (warehouse.insert_values, warehouse.INSERT_VALUES_SQL, False),
    "insert_partial": (warehouse.insert_partial, warehouse.INSERT_PARTIAL_SQL, False),
    "temp_table": (warehouse.temp_table, warehouse.TEMP_TABLE_SQL, False),
    "staged_join": (warehouse.staged_join, warehouse.STAGED_JOIN_SQL, False),
    "warehouse_stage_reprice": (warehouse.warehouse_stage_reprice,
                                warehouse.WAREHOUSE_STAGE_REPRICE_SQL, False),
    "arithmetic": (star.arithmetic, star.ARITHMETIC_SQL, False),
    "math_modulo": (star.math_modulo, star.MATH_MODULO_SQL, False),
    "math_abs": (star.math_abs, star.MATH_ABS_SQL, False),
    "date_add_days": (star.date_add_days, star.DATE_ADD_DAYS_SQL, False),
    "str_replicate": (star.str_replicate, star.STR_REPLICATE_SQL, False),
    "str_concat": (star.str_concat, star.STR_CONCAT_SQL, False),
    "str_plus": (star.str_plus, star.STR_PLUS_SQL, False),
    "cross_join": (star.cross_join, star.CROSS_JOIN_SQL, False),
    "create_table": (star.create_table, star.CREATE_TABLE_SQL, False),
    "insert_select": (star.insert_select, star.INSERT_SELECT_SQL, False),
    "star_schema_load": (star.star_schema_load, star.STAR_SCHEMA_LOAD_SQL, False),
    "sales_grid": (star.sales_grid, star.SALES_GRID_SQL, False),
    "monthly_sales": (star.monthly_sales, star.MONTHLY_SALES_SQL, False),
    "top_customers_by_region": (star.top_customers_by_region, star.TOP_CUSTOMERS_BY_REGION_SQL,
                                False),
    "redelivery_profile": (trace.redelivery_profile, trace.REDELIVERY_PROFILE_SQL, False),
    "lookup_replay": (trace.lookup_replay, trace.LOOKUP_REPLAY_SQL, False),
    "query_regressions": (trace.query_regressions, trace.QUERY_REGRESSIONS_SQL, False),
    "peak_concurrency": (trace.peak_concurrency, trace.PEAK_CONCURRENCY_SQL, False),
    "login_log_history": (login_loading.login_log_history, login_loading.LOGIN_LOG_HISTORY_SQL, False),
    "product_dimension_build": (warehouse.product_dimension_build,
                                warehouse.PRODUCT_DIMENSION_BUILD_SQL, False),
    "customer_retention": (star.customer_retention, star.CUSTOMER_RETENTION_SQL, False),
    "index_advice_priority": (advice.index_advice_priority, advice.INDEX_ADVICE_PRIORITY_SQL, True),
    "call_sessions": (sessions.call_sessions, sessions.CALL_SESSIONS_SQL, False),
    "overlapping_queries": (trace.overlapping_queries, trace.OVERLAPPING_QUERIES_SQL, False),
    "parameter_sensitivity": (trace.parameter_sensitivity, trace.PARAMETER_SENSITIVITY_SQL, False),
    "product_affinity": (star.product_affinity, star.PRODUCT_AFFINITY_SQL, False),
    "timeout_profile": (trace.timeout_profile, trace.TIMEOUT_PROFILE_SQL, False),
    "shared_user_names": (users.shared_user_names, users.SHARED_USER_NAMES_SQL, False),
    "version_histogram": (login_loading.version_histogram, login_loading.VERSION_HISTOGRAM_SQL, False),
    "login_burst_report": (login.login_burst_report, login.LOGIN_BURST_REPORT_SQL, False),
    "dormant_users": (login.dormant_users, login.DORMANT_USERS_SQL, False),
    "current_time": (users.current_time_job, users.CURRENT_TIME_SQL, False),
    "str_quotename": (users.str_quotename_job, users.STR_QUOTENAME_SQL, False),
    "cast_text": (users.cast_text_job, users.CAST_TEXT_SQL, False),
    "query_log_stats": (trace.query_log_stats, trace.QUERY_LOG_STATS_SQL, False),
    "daily_query_time": (trace.daily_query_time, trace.DAILY_QUERY_TIME_SQL, False),
    "workload_impact": (trace.workload_impact, trace.WORKLOAD_IMPACT_SQL, False),
    "parameter_coverage": (trace.parameter_coverage, trace.PARAMETER_COVERAGE_SQL, False),
    "top_n_ordered": (trace.top_n_ordered, trace.TOP_N_ORDERED_SQL, False),
    "exists_subquery": (trace.exists_subquery, trace.EXISTS_SUBQUERY_SQL, False),
    "cast_decimal": (trace.cast_decimal_job, trace.CAST_DECIMAL_SQL, False),
    "substitution_check": (trace.substitution_check, trace.SUBSTITUTION_CHECK_SQL, False),
    "cross_apply": (advice.cross_apply, advice.CROSS_APPLY_SQL, False),
    "index_advice_report": (advice.index_advice_report, advice.INDEX_ADVICE_REPORT_SQL, True),
    "str_replace": (advice.str_replace_job, advice.STR_REPLACE_SQL, False),
    "event_capture_stream": (capture.event_capture_stream, capture.EVENT_CAPTURE_STREAM_SQL, False),
    "streaming_query_stats": (stats.streaming_query_stats, trace.QUERY_LOG_STATS_SQL, False),
    "login_log_stream_upsert": (upsert.login_log_stream_upsert,
                                login_loading.LOGIN_LOG_UPSERT_SQL, False),
}


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con_sf001, name):
    job, sql, ordered = CASES[name]
    check(job(spark, sf001), con_sf001, sql, ordered=ordered, rel=1e-6)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, name):
    job, sql, ordered = CASES[name]
    check(job(spark, odd), con_odd, sql, ordered=ordered, rel=1e-6)
