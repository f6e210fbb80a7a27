"""Index choice, copy upkeep and workload analysis against plain Python versions.

All calls, users and advice are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators import change_points, index_choice, overlaps, replay, workload
from quarry.operators.copy_upkeep import NarrowCopy, daily_changes
from quarry.operators.layout import same_multiset, write_with_filter
from quarry.operators.versions import latest_versions
from quarry.plans import advice, login_loading
from quarry.session import RunSpace
from quarry.streaming import hot_values, sessions
from tests.oracle import check, duck

DAY = dt.datetime(2026, 11, 1)


def calls(spark, rows):
    """Trace events from (query, seconds after the first day, milliseconds, parameter)."""
    return spark.createDataFrame(
        [(i, q, DAY + dt.timedelta(seconds=s), Decimal(str(ms)), p) for i, (q, s, ms, p) in enumerate(rows)],
        "event_id long, query_hash string, ts timestamp_ntz, duration_ms decimal(18,2), parameter string")


# ---- index choice

def chosen_by_trying(indexes: dict, size) -> list:
    """Greedy choice written from its definition: {(table, key, included): advice}."""
    serves = lambda i, a: (i[0] == a[0] and i[1][:len(a[1])] == a[1] and set(i[1] + i[2]) >= set(a[1] + a[2]))
    left, found = dict(indexes), []
    while left:
        gain = {i: sum(n for a, n in left.items() if serves(i, a)) for i in indexes}
        best = min((i for i in indexes if gain[i]), key=lambda i: (-Fraction(gain[i], size(i)), size(i), i))
        found.append((best, gain[best], size(best)))
        left = {a: n for a, n in left.items() if not serves(best, a)}
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_indexes_are_chosen_by_advice_served_per_byte(spark, seed):
    rng = np.random.default_rng(seed)
    names = {"t": ["a", "b", "c"], "u": ["a", "d"]}
    rows, indexes = [], Counter()
    for _ in range(40):
        table = str(rng.choice(list(names)))
        order = [str(c) for c in rng.permutation(names[table])][:int(rng.integers(1, 4))]
        usage = [str(u) for u in rng.choice(["EQUALITY", "INEQUALITY", "INCLUDE"], len(order))]
        columns = [(i + 1, c, u) for i, (c, u) in enumerate(zip(order, usage))]
        rows.append((table, [columns[i] for i in rng.permutation(len(columns))]))
        key = tuple(c for want in ("EQUALITY", "INEQUALITY") for _, c, u in columns if u == want)
        if key:
            indexes[(table, key, tuple(sorted(c for _, c, u in columns if u == "INCLUDE")))] += 1
    unusable = [("t", []), ("t", [(1, "d", "EQUALITY")]), ("t", [(1, "a", None)]), ("t", [(1, "a", "INCLUDE")]),
                ("t", [(1, "a", "EQUALITY"), (1, "b", "EQUALITY")]), ("t", [(1, "a", "EQUALITY"), (2, "a", "INCLUDE")])]
    kind = schemas.INDEX_ADVICE["columns"].dataType.simpleString()
    known = F.when(F.col("table_name") == "t", F.array(*map(F.lit, "abc"))).otherwise(F.array(*map(F.lit, "ad")))
    advised = index_choice.advised_indexes(
        spark.createDataFrame(rows + unusable, f"table_name string, columns {kind}"), known)
    t = spark.createDataFrame([(1, "long text", None), (2, None, 5), (3, "é", 6)], "a long, b string, c int")
    u = spark.createDataFrame([(1, 1.5)], "a long, d double")
    got = index_choice.choose_indexes(advised, index_choice.column_bytes(t, "t").union(index_choice.column_bytes(u, "u")))
    held = {("t", "a"): 24, ("t", "b"): 11, ("t", "c"): 16, ("u", "a"): 8, ("u", "d"): 8}
    size = lambda i: (24 if i[0] == "t" else 8) + sum(held[i[0], c] for c in i[1] + i[2])
    expected = chosen_by_trying(indexes, size)
    so_far = list(itertools.accumulate(s for _, _, s in expected))
    assert [tuple(r) for r in got.collect()] == [
        (n, i[0], list(i[1]), list(i[2]), gain, s, total)
        for n, ((i, gain, s), total) in enumerate(zip(expected, so_far), 1)]


def test_indexes_of_empty_tables_cost_nothing(spark):
    kind = schemas.INDEX_ADVICE["columns"].dataType.simpleString()
    advised = index_choice.advised_indexes(spark.createDataFrame(
        [("t", [(1, "a", "EQUALITY")])], f"table_name string, columns {kind}"), F.array(F.lit("a")))
    sizes = index_choice.column_bytes(spark.createDataFrame([], "a long"), "t")
    assert [tuple(r) for r in index_choice.choose_indexes(advised, sizes).collect()] == [(1, "t", ["a"], [], 1, 0, 0)]
    assert index_choice.choose_indexes(advised.where("false"), sizes).isEmpty()


def test_stored_advice_is_served_whole(spark, sf001):
    got = advice.index_selection(spark, sf001).collect()
    served = duck(sf001).execute("""
        SELECT count(*) FROM index_advice WHERE database_id = 7 AND len(columns) > 0
        AND statement IN ('[LoginApp].[dbo].[employee]', '[LoginApp].[dbo].[employee_log]')
        AND len(list_filter(columns, lambda c: c.column_name IS NULL)) = 0
        AND len(list_filter(columns, lambda c: c.column_usage <> 'INCLUDE')) > 0""").fetchall()[0][0]
    assert sum(r["advice_served"] for r in got) == served > 0
    ratio = [r["advice_served"] / r["index_bytes"] for r in got]
    assert ratio == sorted(ratio, reverse=True)


# ---- narrow copy

def test_copy_is_kept_up_to_date(spark, sf001, odd):
    for root in (sf001, odd):
        got = login_loading.narrow_copy_upkeep(spark, root)
        assert got.where("rows_written < inserted + changed").isEmpty()
        check(got.drop("rows_written"), duck(root), login_loading.NARROW_COPY_UPKEEP_SQL)


def test_only_buckets_with_outdated_rows_are_rewritten(spark):
    at = lambda day: DAY + dt.timedelta(days=day)
    versions = [(i, i % 8, at(0), None, at(0), None) for i in range(80)]
    versions += [(i, 100 + i, None, "moved", at(0), at(1)) for i in range(5)]
    versions += [(i, i % 8, at(0), "back", at(0), at(2)) for i in range(3)]
    versions += [(200, None, None, None, at(2), None)]
    log = spark.createDataFrame(versions, schemas.EMPLOYEE_LOG)
    columns = login_loading.COPY_COLUMNS
    changes = daily_changes(log, columns).orderBy("log_id").checkpoint()
    with RunSpace(spark, "copy") as space:
        copy = NarrowCopy(space, log.select(*columns).schema, "employee_id", buckets=8)
        for day in range(3):
            one = changes.where(F.col("day") == at(day).date())
            assert copy.apply(one) >= one.count()
            now = latest_versions(log.where(F.coalesce("modified_date", "created_date") <= at(day)))
            assert same_multiset(copy.read(), now.select(*columns))
        copy.apply(changes.where(F.col("day") == at(2).date()))  # once more, as after a failure
        assert same_multiset(copy.read(), latest_versions(log).select(*columns))
        files = lambda: set(copy._files().select("bucket", F.input_file_name()).distinct().collect())
        before = files()
        assert copy.tidy(most_outdated=0.3) > 0
        kept = before & files()
        assert kept and {r[0] for r in before - kept} == {r[0] for r in files() - kept}
        assert copy.tidy(most_outdated=0.3) == 0
        assert same_multiset(copy.read(), latest_versions(log).select(*columns))
        for user in (1, 101, 9999):
            assert same_multiset(copy.lookup(user), latest_versions(log).where(F.col("employee_id") == user).select(*columns))


# ---- change points

def changes_by_pairs(rows: list, chance: float = 0.001) -> list:
    """(time, U) of all changes, from all pairs of calls (time, duration)."""
    n, best = len(rows), (0, None, 0)
    for t in sorted({t for t, _ in rows}):
        u = sum((a > b) - (a < b) for s, a in rows if s < t for r, b in rows if r >= t)
        if abs(u) > best[0]:
            best = (abs(u), t, u)
    if not n or 2 * math.exp(-6 * best[0] ** 2 / (n ** 3 + n ** 2)) >= chance:
        return []
    early, late = ([r for r in rows if (r[0] < best[1]) == side] for side in (True, False))
    return sorted([*changes_by_pairs(early), (best[1], best[2]), *changes_by_pairs(late)])


def test_changes_in_duration_are_found(spark):
    rng = np.random.default_rng(9)
    level = {"flat": [20] * 120, "one": [30] * 60 + [5] * 70, "three": [10] * 50 + [40] * 50 + [12] * 60 + [90] * 40,
             "short": [1, 9], "equal": [7] * 50}
    rows = [(q, int(rng.integers(i * 9000, i * 9000 + 20_000)), round(v + (0 if q == "equal" else rng.normal() * 3), 1), None)
            for q, values in level.items() for i, v in enumerate(values)]
    events = calls(spark, rows)
    got = change_points.change_points(events.union(events.limit(30))).collect()
    found = {q: [(r["changed_at"], r["direction"], r["calls_before"], r["median_ms_before"], r["calls_after"],
                  r["median_ms_after"]) for r in sorted(got, key=lambda r: r["changed_at"]) if r["query_hash"] == q]
             for q in level}
    for q in level:
        own = [(DAY + dt.timedelta(seconds=s), ms) for name, s, ms, _ in rows if name == q]
        changes = changes_by_pairs(own)
        borders = [DAY - dt.timedelta(1), *(t for t, _ in changes), DAY + dt.timedelta(999)]
        parts = [[ms for t, ms in own if a <= t < b] for a, b in zip(borders, borders[1:])]
        side = [(len(p), pytest.approx(float(np.median(p)))) for p in parts]
        assert found[q] == [(t, "faster" if u > 0 else "slower", *side[i], *side[i + 1]) for i, (t, u) in enumerate(changes)]
    assert [len(found[q]) for q in level] == [0, 1, 3, 0, 0]
    assert change_points.change_points(events.where("false")).isEmpty()


# ---- overlaps

@pytest.mark.parametrize("calls_per_slice", [3, 50_000])
def test_time_that_queries_run_together(spark, calls_per_slice):
    rng = np.random.default_rng(4)
    rows = [(str(rng.choice(list("abcd"))), int(rng.integers(0, 60)), int(rng.integers(0, 9)) * 500, None) for _ in range(70)]
    # Half seconds in which each query runs, by its number of calls.
    level = Counter((q, h) for q, s, ms, _ in rows for h in range(2 * s - ms // 500, 2 * s))
    runs = lambda q, least=1: {h for (name, h), n in level.items() if name == q and n >= least}
    expected = {}
    for a, b in itertools.combinations_with_replacement("abcd", 2):
        both = runs(a, 2) if a == b else runs(a) & runs(b)
        if both:
            expected[a, b] = (500 * len(both), len(both) / len(runs(a)), len(both) / len(runs(b)))
    got = overlaps.overlapping_queries(calls(spark, rows), calls_per_slice).collect()
    assert {(r[0], r[1]): (float(r[2]), r[3], r[4]) for r in got} == expected
    assert overlaps.overlapping_queries(calls(spark, rows).where("false")).isEmpty()


# ---- draws

def test_draws_follow_the_counts(spark):
    counts = {1: 1, 2: 5000, 3: 70, 4: 333, **{i: 2 for i in range(10, 400)}}
    df = spark.createDataFrame(list(counts.items()), "id long, calls long")
    total, starts = sum(counts.values()), set()
    for seed in range(4):
        got = [tuple(r) for r in replay.proportional_draws(df, "id", 100, seed).collect()]
        assert sorted(p for p, _ in got) == list(range(1, 101))
        drawn = Counter(v for _, v in got)
        assert all(100 * n // total <= drawn[v] <= -(-100 * n // total) for v, n in counts.items())
        assert sorted(got) == sorted(tuple(r) for r in replay.proportional_draws(df.repartition(7), "id", 100, seed).collect())
        starts.add(tuple(sorted(got)))
    assert len(starts) == 4
    assert replay.proportional_draws(df.where("false"), "id", 100, 1).isEmpty()


# ---- streams

def test_frequent_values_in_fixed_memory(spark):
    rng = np.random.default_rng(8)
    stored, seen, kept = None, Counter(), 20
    for batch in range(6):
        values = [int(v) for v in rng.zipf(1.3, 400) % 1000] + [2000 + batch] * 5
        seen.update(values)
        stored = hot_values.add_counts(stored, spark.createDataFrame([(v,) for v in values], "v long"), ["v"], kept).checkpoint()
        rows = stored.collect()
        n = sum(seen.values())
        assert len(rows) <= kept and {r["n"] for r in rows} == {n}
        found = {r["v"]: r["calls"] for r in rows}
        assert all(seen[v] - n / kept <= found.get(v, 0) <= seen[v] for v in seen)


def test_hot_values_and_spells_after_a_restart(spark, tmp_path):
    rng = np.random.default_rng(12)
    gap = 1800
    seconds = [0, gap, 2 * gap - 1, 5 * gap, *(int(x) for x in rng.integers(0, 90_000, 120))]
    events = calls(spark, [("q", s, 1.5, "p") for s in seconds]).withColumn("session_id", F.col("event_id") % 3)
    # The last file has late events, copies of earlier ones and a call one microsecond short of the gap.
    late = calls(spark, [("r", 3 * gap - 1, 2, None)]).withColumns(
        {"session_id": F.lit(2).cast("long"), "event_id": F.lit(999).cast("long"), "ts": F.expr("ts + INTERVAL '0.999999' SECOND")})
    parts = [events.where("event_id > 60"), events.where("event_id <= 60 or event_id > 100").unionByName(late)]
    source, out = str(tmp_path / "in"), {k: str(tmp_path / k) for k in ("spells", "values", "c1", "c2")}
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        stream = lambda: spark.readStream.schema(events.schema).parquet(source)
        sessions.start_call_spells(stream(), out["spells"], out["c1"], available_now=True).awaitTermination()
        hot_values.start_hot_values(stream(), ["query_hash"], out["values"], out["c2"], available_now=True).awaitTermination()
    every = events.unionByName(late)
    expected = []
    for session in range(3):
        own = sorted((r["ts"], r["query_hash"], r["duration_ms"]) for r in every.collect() if r["session_id"] == session)
        spells = []
        for call in own:
            if not spells or call[0] - spells[-1][-1][0] >= dt.timedelta(seconds=gap):
                spells.append([])
            spells[-1].append(call)
        expected += [(session, s[0][0], s[-1][0], len(s), len({c[1] for c in s}), sum(c[2] for c in s)) for s in spells]
    assert sorted(tuple(r) for r in sessions.read_call_spells(spark, out["spells"]).collect()) == sorted(expected)
    delivered = parts[0].count() + parts[1].count()
    assert {tuple(r) for r in hot_values.read_hot_values(spark, out["values"], ["query_hash"], 0.5).collect()} == {("q", delivered - 1)}


def test_spells_leave_the_state_where_lateness_is_bounded(spark, tmp_path):
    events = calls(spark, [("q", s, 1, None) for s in (0, 60, 20_000, 90_000)]).withColumn("session_id", F.lit(1).cast("long"))
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    events.coalesce(1).write.parquet(source)
    stream = spark.readStream.schema(events.schema).parquet(source)
    sessions.start_call_spells(stream, out, str(tmp_path / "c"), latest="1 hour", available_now=True).awaitTermination()
    assert sorted(r["calls"] for r in spark.read.parquet(out).collect()) == [1, 2]


def test_lookup_is_the_busiest_query(spark):
    events = calls(spark, [("a", 1, 1, "5"), ("b", 2, 1, "6"), ("b", 3, 1, "7")])
    assert {r["parameter"] for r in workload.of_query(events, None).collect()} == {"6", "7"}


def test_row_groups_without_the_value_are_skipped(spark, tmp_path):
    def rows_read(path, value):
        found = spark.read.parquet(path).where(F.col("user") == value)
        n = len(found.collect())
        leaf = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n, leaf.metrics().apply("numOutputRows").value()

    log = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(100_000)).alias("user"), "id").coalesce(1)
    value = log.groupBy("user").count().where("count = 1 and user > 50000").agg(F.min("user")).first()[0]
    # Many small row groups, with more users than a dictionary holds.
    small = {"parquet.block.size": "262144", "parquet.dictionary.page.size": "1024"}
    for name, size in small.items():
        spark.conf.set(name, size)
    try:
        log.write.parquet(f"{tmp_path}/plain")
        write_with_filter(log, f"{tmp_path}/filtered", "user")
    finally:
        for name in small:
            spark.conf.unset(name)
    assert rows_read(f"{tmp_path}/plain", value) == (1, 200_000)
    n, read = rows_read(f"{tmp_path}/filtered", value)
    assert n == 1 and read < 50_000
