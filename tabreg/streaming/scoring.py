"""Scoring listings as they arrive, with fold models fitted in batch.

The fold models are column expressions, so the streaming plan is a
stateless projection: each micro-batch of new listing files is priced and
appended to the sink.  The checkpoint folder records which files were
done, so a restarted or re-attempted query neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabreg.functions.exprs import valid_positive
from tabreg.operators.cv import fold_mean
from tabreg.operators.linear import LinearModel


def stream_listing_prices(spark: SparkSession, source_dir: str, schema: StructType,
                          models: dict[int, LinearModel], sink_dir: str, checkpoint: str,
                          max_files_per_trigger: int = 100) -> StreamingQuery:
    """Prices new listing files in ``source_dir`` into Parquet under ``sink_dir``.

    A price that is not finite and positive fails the batch instead of
    being written.
    """
    pred = fold_mean(models)
    price = F.exp(pred)
    guarded = F.when(valid_positive(price), price).otherwise(F.raise_error(F.lit("invalid predicted price")))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    out = stream.select("Id", guarded.alias("SalePrice"))
    return (out.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint)
            .outputMode("append").start())
