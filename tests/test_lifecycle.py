"""Table lifecycles: creation and failure on existing names, positional
appends, checked loads that write nothing on a violation, merges that are
idempotent, private staging tables and scratch tables dropped on error."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry import schemas
from quarry.operators.layout import write_covering_copy
from quarry.operators.numbering import number_scanned_rows
from quarry.operators.versions import merge_versions
from quarry.plans import login_loading, star, warehouse
from quarry.session import RunSpace, path_exists
from quarry.sources import catalog
from quarry.sources.staging import ScratchTable, StagingTable
from quarry.sources.tables import read_table, with_arrival_order


@pytest.fixture
def space(spark):
    s = RunSpace(spark, "test")
    yield s
    s.close()


def test_create_table_fails_on_existing_name_without_changes(spark, space, tiny):
    table = space.table("p")
    catalog.create_table(spark, table, schemas.STAR_PRODUCTS, not_null=["product_id"])
    catalog.insert_select(read_table(spark, tiny, "star_products"), table)
    before = spark.table(table).count()
    with pytest.raises(AnalysisException):
        catalog.create_table(spark, table, schemas.STAR_PRODUCTS)
    assert spark.table(table).count() == before
    assert spark.table(table).schema.simpleString() == (
        "struct<product_id:bigint,product_name:string,category:string,price:decimal(18,2)>")


def test_not_null_column_rejects_null_rows(spark, space):
    table = space.table("p")
    catalog.create_table(spark, table, schemas.STAR_PRODUCTS, not_null=["product_id"])
    # Made-up product rows for the test; the second has no key.
    rows = spark.createDataFrame([(1, "a", "VHS", Decimal("1.00")), (None, "b", "VHS", None)],
                                 schemas.STAR_PRODUCTS)
    with pytest.raises(catalog.ConstraintViolation):
        catalog.insert_select(rows, table)
    assert spark.table(table).isEmpty()
    catalog.insert_select(rows.where(F.col("product_id").isNotNull()), table)
    # Many valid rows in several tasks and one bad row: no task's output is kept.
    mixed = (spark.range(1, 20001, numPartitions=8)
             .select(F.col("id").alias("product_id"), F.lit("p").alias("product_name"),
                     F.lit("VHS").alias("category"), F.lit(None).cast("decimal(18,2)").alias("price"))
             .union(rows.where(F.col("product_id").isNull())))
    with pytest.raises(catalog.ConstraintViolation):
        catalog.insert_select(mixed, table)
    assert spark.table(table).count() == 1


def test_select_into_fails_when_table_exists(spark, space, tiny):
    table = space.table("t")
    df = read_table(spark, tiny, "employee")
    catalog.select_into(df, table)
    with pytest.raises(AnalysisException):
        catalog.select_into(df, table)
    assert spark.table(table).count() == df.count()


def test_insert_select_matches_by_position(spark, space):
    table = space.table("t")
    catalog.create_table(spark, table, schemas.STAR_SALES)
    src = spark.createDataFrame([(1, 20, 10)], "a long, b long, c long")
    catalog.insert_select(src, table, ["sale_id", "customer_id", "product_id"])
    row = spark.table(table).first()
    assert (row.sale_id, row.product_id, row.customer_id, row.quantity) == (1, 10, 20, None)


def test_replace_table_twice_gives_same_rows(spark, space, tiny):
    df = read_table(spark, tiny, "employee")
    catalog.replace_table(df, space.table("e"))
    again = catalog.replace_table(df, space.table("e"))
    assert again.count() == df.count() and again.exceptAll(df).isEmpty()


def test_reset_database_drops_tables_not_reloaded(spark, tiny):
    out = login_loading.reset_dataset(spark, tiny)
    names = {r.table_name for r in out.collect()}
    assert names == {"employee", "employee_log"}


def test_rejected_batch_writes_nothing(spark, space, tiny):
    catalog.create_table(spark, space.table("employee_log"), schemas.EMPLOYEE_LOG,
                         not_null=["log_id", "employee_id"])
    batch = read_table(spark, tiny, "employee_log")
    users = read_table(spark, tiny, "employee")
    violations = login_loading.checked_log_load(batch, users, space, "employee_log")
    assert not violations.isEmpty()
    assert spark.table(space.table("employee_log")).isEmpty()


def test_clean_batch_is_appended(spark, space, tiny):
    catalog.create_table(spark, space.table("employee_log"), schemas.EMPLOYEE_LOG,
                         not_null=["log_id", "employee_id"])
    users = read_table(spark, tiny, "employee")
    batch = (login_loading.current_log(spark, tiny)
             .join(users.select(F.col("id").alias("employee_id")), "employee_id", "left_semi"))
    violations = login_loading.checked_log_load(batch, users, space, "employee_log")
    assert violations.isEmpty()
    assert spark.table(space.table("employee_log")).count() == batch.count()
    # The same rows again are refused; new ones are not.
    again = login_loading.checked_log_load(batch, users, space, "employee_log")
    assert again.count() == batch.count() and {r.rule for r in again.select("rule").distinct().collect()} == {
        "stored_log_id"}
    new = batch.withColumn("log_id", F.col("log_id") + 10 ** 9)
    assert login_loading.checked_log_load(new, users, space, "employee_log").isEmpty()
    assert spark.table(space.table("employee_log")).count() == 2 * batch.count()


def test_upsert_that_stops_on_the_way_loses_nothing(spark, space):
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.EMPLOYEE_LOG
                        if f.name not in ("log_id", "notes"))
    rows = lambda ids, notes="'x'": spark.sql(
        f"SELECT id AS log_id, {notes} AS notes, {columns} FROM VALUES {ids} AS t(id)")
    table = space.table("current")
    login_loading.upsert_current_log(rows("(1L), (2L)"), table)
    with pytest.raises(Exception, match="stopped for the test"):
        login_loading.upsert_current_log(rows("(3L)", "raise_error('stopped for the test')"), table)
    assert spark.table(table).count() == 2
    for _ in range(2):
        login_loading.upsert_current_log(rows("(3L)"), table)
        assert sorted(r.log_id for r in spark.table(table).collect()) == [1, 2, 3]


def test_upsert_writes_only_the_buckets_it_touches(spark, tiny):
    space = RunSpace(spark, "buckets")
    table, log = space.table("current"), read_table(spark, tiny, "employee_log")
    login_loading.upsert_current_log(log, table, buckets=8)
    files = lambda: {tuple(r) for r in spark.table(table).select("bucket", F.input_file_name()).distinct().collect()}
    before = files()
    one = log.limit(1).withColumn("modified_date", F.lit("2030-01-01").cast("timestamp_ntz"))
    merged = login_loading.upsert_current_log(one, table)
    assert merged.where("year(modified_date) = 2030").count() == 1
    changed = {b for b, _ in before ^ files()}
    assert len({b for b, _ in before}) == 8 and len(changed) == 1
    space.close()
    assert not path_exists(spark, space.folder)


def test_scanned_rows_are_numbered_alike_under_any_split(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(60_000).repartition(3).write.option("parquet.block.size", 50_000).parquet(path)
    numbered = number_scanned_rows(with_arrival_order(spark.read.parquet(path)))
    key = "spark.sql.files.minPartitionNum"
    seen = []
    for n in (1, 7, 40):
        spark.conf.set(key, str(n))
        seen.append({r.rn: r.id for r in numbered.collect()})
    spark.conf.unset(key)
    assert set(seen[0]) == set(range(1, 60_001)) and seen[0] == seen[1] == seen[2]


def test_null_checks_reach_the_scan(spark, tiny, capsys):
    login_loading.not_null_check(spark, tiny).explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out


def test_violation_rules_on_made_up_rows(spark, tiny):
    users = spark.createDataFrame([(1,), (2,)], "id long")
    ts = dt.datetime(2026, 12, 1)
    # Made-up log rows: log 10 twice, log 11 with no user, log 12 with an unknown user.
    batch = spark.createDataFrame(
        [(10, 1, None, None, ts, None), (10, 1, None, None, ts, None),
         (11, None, None, None, ts, None), (12, 99, None, None, ts, None),
         (13, 2, None, None, ts, None)], schemas.EMPLOYEE_LOG)
    got = {(r.log_id, r.rule, r.n_rows) for r in login_loading.log_violations(batch, users).collect()}
    assert got == {(10, "duplicate_log_id", 2), (11, "null_employee_id", 1),
                   (12, "orphan_employee_id", 1)}


def test_merge_is_order_and_split_independent(spark, tiny):
    log = read_table(spark, tiny, "employee_log")
    empty = spark.createDataFrame([], schemas.EMPLOYEE_LOG)
    whole = merge_versions(empty, log)
    a, b = log.randomSplit([0.5, 0.5], seed=3)
    split = merge_versions(merge_versions(empty, b), a)
    twice = merge_versions(whole, log)
    for other in (split, twice):
        assert whole.exceptAll(other).isEmpty() and other.exceptAll(whole).isEmpty()


def test_upsert_rerun_leaves_table_unchanged(spark, space, tiny):
    table = space.table("current")
    batch = read_table(spark, tiny, "employee_log")
    first = [tuple(r) for r in login_loading.upsert_current_log(batch, table).collect()]
    second = [tuple(r) for r in login_loading.upsert_current_log(batch, table).collect()]
    assert sorted(first, key=str) == sorted(second, key=str)
    assert len(first) == batch.select("log_id").distinct().count()


def test_identity_continues_after_existing_maximum(spark, tiny):
    out = login_loading.identity_assign(spark, tiny, existing_max=1000)
    n = out.count()
    assert sorted(r[0] for r in out.select("surrogate_id").collect()) == list(range(1001, 1001 + n))


def test_staging_table_is_private_and_dropped(spark):
    with StagingTable(spark, "stage_test", warehouse.STAGE_SCHEMA) as stage:
        stage.append_values([(1, "Gaming", Decimal("42.42"))])
        stage.append_values([(2, "Retro Media", Decimal("1.10"))])
        assert stage.read().count() == 2
        other = spark.newSession()
        assert not other.catalog.tableExists("stage_test")
        folder = stage.folder
    assert not spark.catalog.tableExists("stage_test")
    assert not path_exists(spark, folder)


def test_scratch_table_dropped_on_error(spark, space):
    name = None
    with pytest.raises(RuntimeError):
        with ScratchTable(spark, f"`{space.database}`", warehouse.STAGE_SCHEMA) as scratch:
            name = scratch.name
            scratch.insert_values([(1, "Gaming", Decimal("42.42"))])
            assert scratch.read().count() == 1
            raise RuntimeError("fail inside the scratch block")
    assert not spark.catalog.tableExists(name.replace("`", ""))


def test_lookup_compare_for_rare_and_null_user(spark, tiny):
    current = login_loading.current_log(spark, tiny).where("employee_id = 1").count()
    assert login_loading.lookup_index_compare(spark, tiny, employee_id=1).count() == current
    assert login_loading.lookup_index_compare(spark, tiny, employee_id=None).isEmpty()


def test_covering_copy_is_bucketed_and_pruned(spark, tiny):
    copy = login_loading.covering_copy(spark, tiny, buckets=8)
    lookup = copy.where(F.col("employee_id") == 50)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan


def test_same_multiset_counts_multiplicities(spark):
    from quarry.operators.layout import same_multiset
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    assert same_multiset(a, a.orderBy("k"))
    assert not same_multiset(a, a.distinct())
    assert not same_multiset(a, a.union(spark.createDataFrame([(3, "y")], a.schema)))


def test_upsert_in_two_batches_equals_one(spark, space, tiny):
    batch = read_table(spark, tiny, "employee_log")
    newer_first, older_later = batch.randomSplit([0.5, 0.5], seed=11)
    table = space.table("current_split")
    login_loading.upsert_current_log(newer_first, table)
    split = login_loading.upsert_current_log(older_later, table)
    whole = login_loading.upsert_current_log(batch, space.table("current_whole"))
    assert split.exceptAll(whole).isEmpty() and whole.exceptAll(split).isEmpty()


def test_closing_all_run_spaces_leaves_no_database(spark):
    spaces = [RunSpace(spark, "left_open") for _ in range(2)]
    RunSpace.close_all()
    databases = {d.name for d in spark.catalog.listDatabases()}
    assert not any(s.database in databases or path_exists(spark, s.folder) for s in spaces)


def test_ordinary_users_lie_in_few_files_of_the_narrow_copy(spark, space):
    log = spark.range(40_000).select(
        F.when(F.col("id") < 20_000, 50).otherwise(F.col("id") % 100).cast("long").alias("employee_id"),
        F.col("id").alias("log_id"))
    copy = write_covering_copy(log, space.table("by_user"), "employee_id", ["log_id"], buckets=4,
                               tiebreak="log_id", write_tasks=16)
    files = {r[0]: r[1] for r in copy.select("employee_id", "_metadata.file_path").groupBy("employee_id").agg(
        F.count_distinct("file_path")).collect()}
    assert files.pop(50) > 2 and max(files.values()) <= 2


def _star_tables(spark, product_ids, customer_ids, sales):
    """Made-up star tables with the given keys; sales are (sale, product, customer) ids."""
    products = spark.createDataFrame([(i, None, None, None) for i in product_ids], schemas.STAR_PRODUCTS)
    customers = spark.createDataFrame([(i, None, None, None) for i in customer_ids],
                                      schemas.STAR_CUSTOMERS)
    return products, customers, spark.createDataFrame([(*s, None, None, None) for s in sales],
                                                      schemas.STAR_SALES)


def _stored_rows(spark, space):
    return [spark.table(space.table(t)).count() for t in ["star_products", "star_customers", "star_sales"]]


def test_sound_star_tables_are_all_written(spark, space):
    tables = _star_tables(spark, [1, 2], [1], [(1, 1, 1), (2, None, 1), (3, 2, None)])
    assert star.load_star_schema(*tables, space).isEmpty()
    assert _stored_rows(spark, space) == [2, 1, 3]


def test_fact_waits_for_both_dimensions_and_rejected_tables_stay(spark, space):
    star.load_star_schema(*_star_tables(spark, [1], [1], [(1, 1, 1)]), space)
    tables = _star_tables(spark, [2, 2, None, None], [2], [(2, 2, 2)])
    found = sorted(tuple(r) for r in star.load_star_schema(*tables, space).select("rule", "table_name").collect())
    assert found == [("duplicate_key", "star_products")] + 2 * [("null_key", "star_products")]
    assert _stored_rows(spark, space) == [1, 2, 1]


def test_orphan_sales_reject_only_the_fact(spark, space):
    tables = _star_tables(spark, [1], [1], [(1, 9, 9), (2, 1, 1), (2, 1, 9)])
    found = sorted(tuple(r)[1:] for r in star.load_star_schema(*tables, space).collect())
    assert found == [(1, "orphan_customer"), (1, "orphan_product"), (2, "duplicate_key"),
                     (2, "orphan_customer")]
    assert _stored_rows(spark, space) == [1, 1, 0]
