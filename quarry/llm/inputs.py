"""Schemas of the text tables and the rule that keeps rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# One row in four is held out: models never learn from it.
HOLDOUT_FOLDS, HELD_OUT_FOLD = 4, 2


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, T.StructType.fromDDL(SCHEMAS[name]))


def held_out(doc_id: Column) -> Column:
    """True for the rows kept out of training, chosen by the id alone. A null id is held out."""
    fold = F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def seeded_order(key: Column, seed: int) -> Column:
    """A 64-bit hash of a key and a seed: a reproducible random order."""
    return F.xxhash64(F.lit(seed), key)
