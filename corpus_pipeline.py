"""From stored documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written to the shared
work folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language_id, mixing, packing, simhash, toxicity
from quarry.llm.inputs import held_out, read_text_table
from quarry.llm.textbatch import free_name
from quarry.session import new_run_folder, remove_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that their nearest labelled examples call toxic."""
    labels = read_text_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    verdict = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels), into=verdict)
    return scored.where(F.col(verdict)["predicted"] == 0).select(docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language at all: null, empty and letterless texts."""
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    verdict = free_name(docs, "language")
    named = language_id.identify_language(docs, model, into=verdict)
    return named.where(F.col(verdict)["lang_pred"] != language_id.UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep nine tenths of all tokens, chosen so that forms, languages and sources come
    as near to their target weights as the documents allow. None comes twice."""
    measured = mixing.measure(docs, os.environ["TOKENIZER_DIR"])
    return mixing.mix_forms(measured, budget_share=0.9, max_epochs=1).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns what the last one wrote."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs, before = read_text_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_path(spark, before)
        before = path
    return docs
