"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept.  All but the last return the columns of `documents`, and any
further ones unchanged, whatever their names.  Rows are told apart by a key of the
stage's own, so null and repeated doc_ids are treated like any other; an empty
table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.config import bound_batches, new_run_dir
from venuespread.llm.decontamination import contained_items
from venuespread.llm.language import learn_languages, with_language
from venuespread.llm.near_copies import near_copy_groups
from venuespread.llm.packing import pack_documents
from venuespread.llm.secret_scan import learn_field, with_secrets
from venuespread.llm.storage import saved
from venuespread.sources.tables import read_table

KEY = "row:key"


def column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def set_apart(docs: DataFrame) -> DataFrame:
    """docs with all columns but the text under names that no operator uses, by their place."""
    bound_batches(docs.sparkSession)
    return docs.select("text", *[column(c).alias(f"column:{i}") for i, c in enumerate(docs.columns) if c != "text"])


def put_back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs under their own names, some of them changed."""
    return found.select(*[changed.get(c, F.col("text" if c == "text" else f"column:{i}")).alias(c) for i, c in enumerate(docs.columns)])


def keyed(docs: DataFrame) -> DataFrame:
    """docs with a key of its own for every row, written so that it never changes."""
    bound_batches(docs.sparkSession)
    return saved(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters (null and empty ones too) or unlike all learned languages; fill in a missing lang."""
    known = with_language(set_apart(docs), learn_languages(docs)).where("NOT rejected")
    return put_back(known, docs, lang=F.coalesce(f"column:{docs.columns.index('lang')}", "lang_pred"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near-copies, the first in the table; repeated rows are copies, and so are all texts without a word."""
    rows = keyed(docs)
    groups = near_copy_groups(rows.select(column(KEY).alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(KEY))
    return rows.join(others, KEY, "left_anti").select(*map(column, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    rows = keyed(docs)
    leaks = contained_items(rows.select(column(KEY).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(*map(column, docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mask in place of every secret; n_chars follows the text, null for a null one."""
    found = with_secrets(set_apart(docs), learn_field(docs), mask="[SECRET]")
    return put_back(found, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048; a null or empty text is its end token alone."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; each one's result is written to the shared folder and read by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
