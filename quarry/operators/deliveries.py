"""Loading deliveries of log rows, each whole or not at all.

A delivery is all rows with one ``delivered_at``. Whether it may load depends on
the deliveries accepted before it, but only through log ids that several of them
hold. So all waiting deliveries are checked together, in one pass, and only those that
share ids are decided in rounds: a delivery loads once it is the earliest undecided one
for all its ids, and rejects all later ones that hold any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir
from quarry.sources import catalog

_FAULTS = ["null_log_ids", "null_employee_ids", "orphan_employee_ids", "repeated_log_ids"]


def _checked_ids(deliveries: DataFrame, users: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per delivery and log_id: its rows, the rows breaking each rule that
    needs no other delivery, and whether the stored log has the id."""
    known = users.select(F.col("id").alias("employee_id"), F.lit(True).alias("known")).distinct()
    no_user = F.col("employee_id").isNull()
    no_id = F.col("log_id").isNull()
    n = F.col("n_rows")
    held = stored.select("log_id", F.lit(True).alias("stored")).distinct()
    return (deliveries.select("delivered_at", "log_id", "employee_id").join(known, "employee_id", "left")
            .groupBy("delivered_at", "log_id").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(no_user).alias("null_employee_ids"),
                F.count_if(~no_user & F.col("known").isNull()).alias("orphan_employee_ids"))
            .join(held, "log_id", "left")
            .select("delivered_at", "log_id", "n_rows", F.when(no_id, n).otherwise(0).alias("null_log_ids"),
                    "null_employee_ids", "orphan_employee_ids",
                    F.when(~no_id & (n > 1), n).otherwise(0).alias("repeated_log_ids"),
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def _accepted(checked: DataFrame) -> DataFrame:
    """The ``delivered_at`` of deliveries to load: no row breaks a rule, and no accepted
    delivery before them holds one of their ids."""
    faults = sum((F.col(c) for c in _FAULTS), F.col("stored").cast("long"))
    sound = checked.groupBy("delivered_at").agg(F.sum(faults).alias("faults")).where("faults = 0").select("delivered_at")
    sound = sound.checkpoint()
    ids = checked.join(sound, "delivered_at", "left_semi").select("log_id", "delivered_at")
    several = ids.groupBy("log_id").count().where("count > 1")
    open_ = ids.join(several, "log_id", "left_semi").checkpoint()
    accepted = sound.join(open_, "delivered_at", "left_anti")
    while not open_.isEmpty():
        first = open_.groupBy("log_id").agg(F.min("delivered_at").alias("first"))
        held = open_.join(first, "log_id")
        loads = (held.groupBy("delivered_at").agg(F.every(F.col("delivered_at") == F.col("first")).alias("loads"))
                 .where("loads").select("delivered_at").checkpoint())
        taken = open_.join(loads, "delivered_at", "left_semi").select("log_id")
        decided = open_.join(taken, "log_id", "left_semi").select("delivered_at").distinct()
        accepted = accepted.unionByName(loads)
        open_ = open_.join(decided, "delivered_at", "left_anti").checkpoint()
    return accepted.checkpoint()


def load_deliveries(deliveries: DataFrame, users: DataFrame, table: str, folder: str) -> DataFrame:
    """Append every acceptable delivery to the log ``table``, in order of ``delivered_at``.

    A delivery is rejected, and none of its rows stored, if a row has no log_id or
    user, names an unknown user, shares its log_id with another row of the delivery
    or has a log_id stored before the delivery's turn. All accepted rows are
    appended by one write. Assumes one writer per table.

    Returns one row per delivery with its rows, whether it was accepted and the rows
    breaking each rule. ``folder`` is a new folder for the checked ids, which the
    result reads.
    """
    spark = deliveries.sparkSession
    _checked_ids(deliveries, users, spark.table(table)).write.parquet(folder)
    checked = spark.read.parquet(folder)
    checkpoint_dir(spark)
    accepted = _accepted(checked)
    catalog.insert_partial(deliveries.join(accepted, "delivered_at", "left_semi").drop("delivered_at"),
                           table, [c for c in deliveries.columns if c != "delivered_at"])

    # Accepted deliveries share no id, so every id has at most one of them.
    loaded = checked.join(accepted, "delivered_at", "left_semi").select(
        "log_id", F.col("delivered_at").alias("loaded_at"))
    in_log = F.col("stored") | F.coalesce(F.col("loaded_at") < F.col("delivered_at"), F.lit(False))
    return (checked.join(loaded, "log_id", "left").groupBy("delivered_at").agg(
                F.sum("n_rows").alias("n_rows"), *(F.sum(c).alias(c) for c in _FAULTS),
                F.sum(F.when(in_log, F.col("n_rows")).otherwise(0)).alias("stored_log_ids"))
            .join(accepted.withColumn("loaded", F.lit(True)), "delivered_at", "left")
            .select("delivered_at", "n_rows", F.coalesce("loaded", F.lit(False)).alias("accepted"),
                    *_FAULTS, "stored_log_ids"))
