"""Token ids of a corpus as Parquet files in order of ``doc_id`` or of a mixture's shards, and their reader.

A row is a document: its id, where its tokens begin in the corpus, their number, and the ids as a list column.
Ids repeat, so pages take dictionary encoding and, once a dictionary outgrows its page, delta encoding (format
version 2). Row groups and pages have set sizes and Parquet's page indexes, so that a filter on ``doc_id`` or
``start`` reads only the pages it needs, and counts never touch the ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.textspans import as_bytes
from tabreg.llm.tokens import encode_texts, ready_tokenizer, shared_tokenizer

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
FILE_TEXT_BYTES = 12 << 20
END_OF_DOCUMENT = 1


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT, file_text_bytes: int = FILE_TEXT_BYTES, by_shard: bool = False) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to the new folder ``path``.

    Ids ascend by ``doc_id`` within and across files. Null ids come first; rows that share an id are ordered by
    text. A null text is written as the end id alone. Other columns are ignored; no rows make an empty table.

    With ``by_shard``, every ``shard`` (numbers from 0) is a file of its own instead, in order of ``place``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), *(["shard", "place"] if by_shard else []))
    shared = shared_tokenizer(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, done = ready_tokenizer(*shared.value), 0
        for batch in batches:
            row = 0
            for ids, ends in encode_texts(tokenizer, as_bytes(batch["text"])):
                sizes = np.diff(ends) + 1
                offsets = np.append(0, np.cumsum(sizes))
                out = np.full(offsets[-1], end_id, np.int32)
                inside = np.ones(len(out), bool)
                inside[offsets[1:] - 1] = False
                out[inside] = ids
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out))
                yield pa.record_batch([batch["doc_id"].slice(row, len(sizes)), pa.array(offsets[:-1] + done), pa.array(sizes), lists], names=["doc_id", "start_in_file", "n_tokens", "token_ids"])
                row, done = row + len(sizes), done + int(offsets[-1])

    if by_shard:
        dealt = docs.repartitionById((docs.agg(F.max("shard")).first()[0] or 0) + 1, F.col("shard"))
        ordered = dealt.sortWithinPartitions("place", "doc_id", "text")
    else:
        n_files = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / file_text_bytes))
        ordered = docs.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, start_in_file bigint, n_tokens bigint, token_ids array<int>")
    encoded.withColumn("file", F.spark_partition_id()).write.options(**{
        "parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES), "parquet.dictionary.page.size": str(PAGE_BYTES),
        "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true", "compression": "zstd",
    }).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before), ``n_tokens`` and ``token_ids`` of written files."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()  # a number for each file
    starts, total = [], 0
    for file, n in sorted(sizes):
        starts.append((file, total))
        total += n
    starts = spark.createDataFrame(starts, "file int, before bigint")
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids")
