"""Mixing sources to target weights under a token budget.

Documents hang in a tree, such as domain, language and source. The budget is handed down
by the weights of each node's children. A child that hasn't enough text leaves its
shortage to its siblings; only what a whole family can't take goes to the families
above. Each leaf then gives a prefix, in tokens, of its documents in seeded random order,
one order after the other if it may repeat them. Documents are taken whole, so a prefix is a
little too short or too long; the next leaves, siblings first, make up for it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.inputs import read_text_table, seeded_order
from quarry.llm.packing import count_tokens
from quarry.llm.textbatch import free_name
from quarry.session import checkpoint_dir

# Random order is cut into so many stretches for counting, so that no leaf is sorted whole.
STRETCHES = 4096

# Target shares of the children of each node; those not named weigh 1.
WEIGHTS = {("long",): 0.5, ("short",): 0.5,
           **{(form, lang): weight for form in ("long", "short")
              for lang, weight in {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()}}


def split_budget(capacity: Mapping[tuple, float], weights: Mapping[tuple, float],
                 budget: float) -> dict[tuple, float]:
    """The budget of each leaf. Keys are paths from the root; all leaves are equally deep.

    No leaf gets more than its capacity. Together they get the budget, or all there is.
    """
    def share(prefix: tuple, leaves: dict[tuple, float], budget: float) -> dict[tuple, float]:
        if len(leaves) == 1 and prefix in leaves:
            return {prefix: min(budget, leaves[prefix])}
        families: dict[tuple, dict[tuple, float]] = {}
        for path, size in leaves.items():
            families.setdefault(path[:len(prefix) + 1], {})[path] = size
        room = {child: sum(own.values()) for child, own in families.items()}
        given, open_ = {}, dict.fromkeys(room)
        while open_:
            total = sum(weights.get(c, 1.0) for c in open_)
            # Children of weight 0 share alike what their siblings can't take.
            part = {c: budget * (weights.get(c, 1.0) / total if total else 1 / len(open_)) for c in open_}
            short = [c for c in open_ if part[c] >= room[c]]
            for c in short or open_:
                given[c] = min(part[c], room[c])
            if not short:
                break
            for c in short:
                budget -= room[c]
                del open_[c]
        return {path: tokens for child, own in families.items()
                for path, tokens in share(child, own, given[child]).items()}

    return share((), dict(capacity), budget) if capacity else {}


def mix(docs: DataFrame, levels: list[str], weights: Mapping[tuple, float], tokens: Column,
        budget_share: float, max_epochs: int = 1, key: str = "doc_id", seed: int = 5,
        epoch: str = "epoch") -> DataFrame:
    """The documents of the mixture, each with the ``epoch`` (from 0) it is read in.

    The budget is ``budget_share`` of all tokens; ``tokens`` counts those of a document.
    A document may come up to ``max_epochs`` times. A leaf's prefix ends before or after
    the document that would exceed its budget, whichever brings all leaves up to this one
    nearer to their budgets. Null is a value of its own in every level.
    Rows with equal keys are taken or left together. A column named like ``epoch`` is
    replaced.
    """
    docs = docs.drop(epoch)
    spark = docs.sparkSession
    leaf = [F.col(c) for c in levels]
    sizes = {tuple(r[:-1]): float(r[-1]) for r in docs.groupBy(*leaf).agg(F.sum(tokens)).collect()}
    budgets = split_budget({p: n * max_epochs for p, n in sizes.items()}, weights,
                           budget_share * sum(sizes.values()))
    names = [free_name(docs, f"leaf_{i}") for i in range(len(levels))]
    whole, rest, last, n = (free_name(docs, c) for c in ("whole_epochs", "rest_tokens", "last_place", "n"))
    types = ", ".join(f"`{n}` {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, levels))
    shares = [(path, int(budget / sizes[path] + 1e-9), budget) for path, budget in budgets.items()]
    shares = [(*path, epochs, budget - epochs * sizes[path]) for path, epochs, budget in shares]
    plan = spark.createDataFrame(shares, f"{types}, `{whole}` int, `{rest}` double")

    def with_leaf(df: DataFrame, table: DataFrame) -> DataFrame:
        same = [df[c].eqNullSafe(table[n]) for c, n in zip(levels, names)]
        return df.join(table, reduce(Column.__and__, same))

    # The place of a document in the epoch that its leaf reads in part.
    place = F.coalesce(seeded_order(F.struct(F.col(key), F.col(whole)), seed), F.lit(0))
    stretch = F.shiftright(place, 64 - STRETCHES.bit_length() + 1)
    placed = with_leaf(docs.select(key, *levels, tokens.alias(n)), plan).select(
        *names, rest, F.col(n).alias("n"), place.alias("place"), stretch.alias("stretch"))
    leaves = Window.partitionBy(*names)
    full = (placed.groupBy(*names, rest, "stretch").agg(F.sum("n").alias("n"))
            .withColumn("upto", F.sum("n").over(leaves.orderBy("stretch")))
            .where(F.col("upto") > F.col(rest))
            .groupBy(*names).agg(F.min(F.struct("stretch", (F.col("upto") - F.col("n")).alias("before"))).alias("cut")))
    # Only the stretch in which the budget runs out is looked at document by document.
    cut = [F.col(f"p.{n}").eqNullSafe(F.col(f"f.{n}")) for n in names]
    ends = (placed.alias("p").join(full.alias("f"), reduce(Column.__and__, cut)
                                   & (F.col("p.stretch") == F.col("f.cut.stretch")))
            .select("p.*", "f.cut.before")
            .withColumn("upto", F.col("before") + F.sum("n").over(leaves.orderBy("place")))
            .where(F.col("upto") > F.col(rest)).groupBy(*names)
            .agg(F.min(F.struct("place", (F.col("upto") - F.col("n")).alias("before"), "n")).alias("end")))
    ends = _whole_documents(shares, {tuple(r[:-1]): r[-1] for r in ends.collect()}, max_epochs)
    plan = spark.createDataFrame([(*r[:-1], ends.get(r[:-2])) for r in shares], f"{types}, `{whole}` int, `{last}` long")
    # No end: the last epoch is read whole, which happens when nothing of it is left over.
    times = F.col(whole) + F.when(place < F.col(last), 1).otherwise(0)
    return (with_leaf(docs, plan).withColumn(epoch, F.explode(
        F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))))
        .select(*docs.columns, epoch))


def _whole_documents(shares: list[tuple], ends: Mapping[tuple, tuple], max_epochs: int) -> dict[tuple, int]:
    """The place before which each leaf's prefix ends.

    ``shares`` has a leaf's path, whole epochs and the tokens of its last one; ``ends`` the
    place and size of the document that exceeds them and the tokens before it. Leaves come
    family by family, so what one lacks goes to its siblings first, then to other families.
    """
    found, owed = {}, 0.0
    for *path, epochs, tokens in shares:
        if end := ends.get(tuple(path)):
            place, before, size = end
            owed += tokens - before
            taken = epochs < max_epochs and abs(owed - size) < abs(owed)
            owed -= size * taken
            found[tuple(path)] = place + taken
    return found


def measure(docs: DataFrame, tokenizers: str) -> DataFrame:
    """``docs`` with their form and tokens. Texts from 4,000 bytes on are long."""
    return count_tokens(docs, tokenizers).withColumn(
        "form", F.when(F.octet_length("text") >= 4000, "long").otherwise("short"))


def mix_forms(measured: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Mix measured documents by form, language and source."""
    checkpoint_dir(measured.sparkSession)
    # Mixing reads its input several times; tokens are counted once.
    return mix(measured.checkpoint(), ["form", "lang", "source"], WEIGHTS, F.col("tokens"), budget_share, max_epochs)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mixture as large as the corpus, in which a document may come twice. TOKENIZER_DIR
    holds the vocabulary that counts tokens."""
    docs = measure(read_text_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return mix_forms(docs.select("doc_id", "form", "lang", "source", "tokens"), budget_share=1.0, max_epochs=2)
