"""URL filtering with the lists as they stood when a page was fetched.

Lists change: entries are added and removed again. Their dated changes become intervals
of validity, and every capture is judged by the entries that were active at its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.textbatch import free_name


def validity_intervals(changes: DataFrame) -> DataFrame:
    """list_name, pattern, blocks, valid_from, valid_to (null: still valid) of list entries.

    ``changes`` has list_name, pattern, blocks (false for lists of allowed sites), added
    (false: removed) and changed_at. Of changes to an entry at one time, removal counts.
    Changes without pattern, list or time are ignored.
    """
    entry = ["list_name", "pattern"]
    dated = (changes.where("list_name is not null and pattern is not null and changed_at is not null")
             .withColumn("pattern", F.regexp_replace(F.lower("pattern"), r"^www\.|/+$", ""))
             .groupBy(*entry, "changed_at")
             .agg(F.min(F.coalesce("added", F.lit(False))).alias("added"),
                  F.max(F.coalesce("blocks", F.lit(True))).alias("blocks")))
    later = F.lead("changed_at").over(Window.partitionBy(*entry).orderBy("changed_at"))
    return dated.withColumn("valid_to", later).where("added").select(
        *entry, "blocks", F.col("changed_at").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, alone and with
    every leading part of the path. Lower case, without scheme, user, port and query."""
    rest = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^?#\s]*)", 1)
    labels = F.split(F.regexp_replace(F.regexp_extract(rest, r"^([^/:]*)", 1), r"\.+$", ""), r"\.")
    n = F.size(labels)
    hosts = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), n - 1)),
                        lambda i: F.array_join(F.slice(labels, i, n), "."))
    parts = F.filter(F.split(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1), "/"), lambda p: p != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda i: F.concat_ws("/", F.lit(""), F.slice(parts, 1, i)))
    both = F.flatten(F.transform(hosts, lambda h: F.transform(
        paths, lambda p: F.when(p == "", h).otherwise(F.concat(h, p)))))
    return F.array_distinct(F.filter(both, lambda p: ~p.startswith("/") & (p != "")))


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url",
                    fetched_at: str = "fetched_at", into: str = "url_verdict") -> DataFrame:
    """``captures`` with the struct ``into``: allowed, list_name, pattern, valid_from.

    The longest active pattern decides; at equal length one that blocks wins, then the
    later entry. Without an active entry, as for a null URL or time, a capture is allowed
    and the other fields are null. Every row stays, repeated ones too; a column named
    ``into`` is replaced.
    """
    captures = captures.drop(into)
    when, what = F.col(fetched_at).alias("at"), F.col(url).alias("of")
    # Each URL and time is judged once, however often it was captured.
    asked = captures.select(what, when).where("of is not null and at is not null").distinct()
    active = ((F.col("valid_from") <= F.col("at"))
              & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    verdict = F.max(F.struct(F.length("pattern").alias("size"), "blocks", "valid_from", "list_name", "pattern"))
    judged = (asked.select("of", "at", F.explode(url_patterns(F.col("of"))).alias("pattern"))
              .join(validity_intervals(changes), "pattern").where(active)
              .groupBy("of", "at").agg(verdict.alias("hit")))
    of, at, hit = (free_name(captures, name) for name in ("of", "at", "hit"))
    return (captures.join(judged.toDF(of, at, hit), (F.col(url) == F.col(of)) & (F.col(fetched_at) == F.col(at)), "left")
            .select(*captures.columns, F.struct(
                (~F.coalesce(f"{hit}.blocks", F.lit(False))).alias("allowed"), F.col(f"{hit}.list_name"),
                F.col(f"{hit}.pattern"), F.col(f"{hit}.valid_from")).alias(into)))
