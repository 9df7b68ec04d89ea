"""From raw documents to a training mixture in token files.

``STAGES`` lists what happens, in order. Every stage takes the documents that the one before kept, as
``(spark, docs, folder)``; ``folder`` holds the tables it needs besides.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabreg.llm.decontaminate import drop_leaks
from tabreg.llm.importance import drop_low_quality
from tabreg.llm.jobs import labelled_texts
from tabreg.llm.mixing import mixed_documents
from tabreg.llm.shared_folder import new_path, stored
from tabreg.llm.simhash import drop_near_duplicates
from tabreg.llm.token_files import read_token_files, write_token_files


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling keeps; labelled documents say what good text is."""
    return drop_low_quality(docs, labelled_texts(spark, folder))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def keep_benchmark_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture by source weights, with each row's place in it; a document comes up to three times."""
    return mixed_documents(docs, places=True)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture as token files in the shared folder, one for each shard and shuffled, read back."""
    path = new_path(spark, "mixture")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_shard=True)
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", keep_benchmark_out),
    ("mixing sources to target weights", mix),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` table, each result written and read again before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
