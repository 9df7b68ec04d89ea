"""The operators of this package applied to whole tables, one function ``(spark, folder)`` a job."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.context_model import score_texts
from tabreg.llm.decontaminate import find_leaks
from tabreg.llm.importance import classify_quality
from tabreg.llm.mixing import plan_mixture
from tabreg.llm.quality_rules import judge_quality
from tabreg.llm.repeated_bytes import remove_repeated_bytes
from tabreg.llm.repeated_windows import repeated_windows
from tabreg.llm.shared_folder import new_path
from tabreg.llm.simhash import near_duplicates
from tabreg.llm.token_files import read_token_files, write_token_files
from tabreg.llm.tokens import count_tokens
from tabreg.llm.url_filter import filter_urls

CONTEXT_TOKENS = 2048
#: Labelled documents that say what good text is; more would hardly change the counts of its letters.
TARGETS = 10_000
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remove_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less every passage of 20 words that stands earlier in the corpus, with a digest of the rest."""
    found = repeated_windows(_table(spark, folder, "documents"), 20)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["begin"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents less every 50-byte string that an earlier document has too, with a digest of the rest."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"), 50)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["begin"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for one context."""
    counts = count_tokens(_table(spark, folder, "documents"), _tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["token_ids"]
        offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(values[i:j].data) for i, j in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(np.array(sums, np.int64))], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in the shared folder, read them back and return a checksum a document."""
    path = new_path(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer())
    return read_token_files(spark, path).mapInArrow(_crc32, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is a near copy of, directly or not."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def labelled_texts(spark: SparkSession, folder: str, most: int = TARGETS) -> DataFrame:
    """Texts of good and harmless documents by their labels, at most ``most``, chosen by a hash of the id.

    Only the chosen ids are sent to the documents, so no text is moved.
    """
    good = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return _table(spark, folder, "documents").join(F.broadcast(chosen), "doc_id").select("text", F.lit(True).alias("is_target"))


def resample_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh every document by its likeness to good text and mark those that the resampling keeps."""
    return classify_quality(_table(spark, folder, "documents"), labelled_texts(spark, folder))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the rule list, and by what trees learn from it."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, also reworded, with the passage's place."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources by weight takes of every document, and the shards that get it."""
    plan = plan_mixture(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the base rules and those of its language and source."""
    return judge_quality(_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word model of six sevenths of them, and under word counts alone."""
    part = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored, totals = score_texts(_table(spark, folder, "documents"), part() != 2)
    return scored.select("doc_id", (part() == 2).alias("held_out"), "n_tokens", "n_known", F.lit(totals.training).cast("bigint").alias("train_tokens"), "base_score", "score")
