"""Physical plans: filters and column selections reach the Parquet scan, no
Python UDF runs, and no full-width rows pass through a single-partition
exchange."""

from __future__ import annotations

import re

import pytest

from quarry.plans import advice, login, login_loading, star, trace, users, warehouse

BATCH_JOBS = [
    login.login_report, login.table_scan, login.project_alias, login.point_lookup,
    login.range_filter, login.top_n, login.null_predicate, login.str_substring_job,
    login.scalar_subquery, login.cte_chain, login.inner_join, login.order_by,
    login.row_number_ordered, login.selectivity_profile, login.level_selectivity,
    login.parameter_sweep, login.login_burst_report, login.dormant_users,
    login_loading.identity_assign, login_loading.default_fill,
    login_loading.not_null_check, login_loading.foreign_key_check,
    warehouse.reprice_products, warehouse.text_equals, warehouse.case_when,
    warehouse.type_conform, warehouse.primary_key_check, warehouse.row_number_unordered,
    warehouse.union_all, star.arithmetic, star.math_modulo, star.math_abs, star.date_add_days,
    star.str_replicate, star.str_concat, star.str_plus, star.cross_join,
    users.row_checksum_job, users.new_id_job, users.seeded_rand_job, users.current_time_job,
    users.str_quotename_job, users.cast_text_job, trace.query_log_stats, trace.daily_query_time,
    trace.workload_impact, trace.parameter_coverage, trace.approx_parameter_coverage,
    trace.query_duration_quantiles, trace.top_n_ordered, trace.exists_subquery,
    trace.cast_decimal_job, trace.substitution_check, advice.cross_apply,
    advice.index_advice_report, advice.str_replace_job,
]


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_full_width_single_partition(spark, tiny, job):
    plan = formatted(job(spark, tiny))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    assert "CartesianProduct" not in plan
    # A single-partition exchange may carry partial aggregates (one row per
    # partition) or the per-partition or per-file sizes of a numbering, never table rows.
    allowed = re.compile(r"^(sum|count|isEmpty|max|min|_number_part|arrival_file|_n)#")
    for block in plan.split("\n\n"):
        if "Arguments: SinglePartition" in block:
            inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
            assert all(allowed.match(c.strip()) for c in inputs.split(",")), block


def test_point_lookup_pushes_filter_and_prunes_columns(spark, tiny):
    plan = formatted(login.point_lookup(spark, tiny))
    assert "PushedFilters: [IsNotNull(employee_id), EqualTo(employee_id,50)]" in plan
    assert "ReadSchema: struct<employee_id:bigint,last_login:timestamp_ntz,notes:string>" in plan


def test_level_filter_reaches_user_scan(spark, tiny):
    plan = formatted(login.login_report(spark, tiny))
    assert "EqualTo(permission_level,20)" in plan


def test_trace_reports_read_only_needed_columns(spark, tiny):
    plan = formatted(trace.query_log_stats(spark, tiny))
    assert "ReadSchema: struct<event_id:bigint,query_hash:string,duration_ms:decimal(18,2)>" in plan


def test_top_n_ordered_is_a_per_partition_top_n(spark, tiny):
    plan = formatted(trace.top_n_ordered(spark, tiny))
    assert "TakeOrderedAndProject" in plan


def test_top_customers_limit_before_the_shuffle(spark, tiny):
    assert "WindowGroupLimit" in formatted(star.top_customers_by_region(spark, tiny))


def test_current_log_drops_superseded_versions_before_the_shuffle(spark, tiny):
    plan = formatted(login.current_log(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_numbering_never_shuffles_the_table(spark, tiny):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        plan = formatted(warehouse.row_number_unordered(spark, tiny))
    finally:
        for key in limits:
            spark.conf.unset(key)
    shuffled = [b for b in plan.split("\n\n") if re.search(r"\) (Shuffle)?Exchange", b)]
    assert shuffled and not any("product_name" in b for b in shuffled)
