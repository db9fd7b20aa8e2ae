"""A corpus pipeline: from raw documents to files of token ids, ready for training.

``STAGES`` lists the steps in order. Each takes the documents that the one before it has left
and decides on them; all but the last return documents again, with the same columns.
``run`` applies them to the table ``documents`` of a folder, writing what each stage keeps to
shared storage, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, mixing, quality_classifier, simhash, token_files
from quarry.llm.queries import END_ID, LEAST_SCORE, TOKENIZER
from quarry.llm.shared import run_folder
from quarry.sources.tables import read_table

# Pieces of texts that a Python worker remembers in the last stage. The workers still hold memory of the stages before.
REMEMBERED_PIECES = 250_000


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier takes for good ones; it learns from the table ``labels``."""
    trees = quality_classifier.train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_classifier.score("text", trees) >= LEAST_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the table ``benchmark``."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources' documents in the proportions of the mix; a document may be taken more than once."""
    return mixing.mixed_documents(docs, in_order=False)


def token_index(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the documents' token ids to new files, in random order, and returns where each document lies in them."""
    path = run_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, by_id=False, remembered=REMEMBERED_PIECES)
    return token_files.token_index(token_files.read_token_files(spark, path)).withColumnRenamed("id", "doc_id").withColumn("path", F.lit(path))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_quality),
    ("near-duplicates", distinct_texts),
    ("benchmark decontamination", uncontaminated),
    ("source mix", mixed_sources),
    ("token files", token_index),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, path = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
