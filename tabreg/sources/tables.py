"""Reading the workflow's tables.

Tables are Parquet files named after the table inside one folder.  Every
reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None,
                   string_columns: tuple[str, ...] = ("MSSubClass",)) -> DataFrame:
    """Reads a labelled CSV export as the workflow expects it.

    Only the empty string and ``NA`` are null, so the category ``None``
    stays a value; code columns such as ``MSSubClass`` stay text although
    they hold digits.  A quoted empty string becomes null too.
    """
    reader = spark.read.option("header", True).option("nullValue", "NA").option("emptyValue", "")
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
        for c in string_columns:
            if c in df.columns:
                df = df.withColumn(c, F.col(c).cast("string"))
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})



def read_predictions(spark: SparkSession, paths: dict[str, str], sep: str = ";") -> DataFrame:
    """Stacks saved out-of-fold prediction files, one per run, tagging each with its run name.

    Files are CSV with a header (a leading byte-order mark is tolerated);
    columns are matched by name, so runs may order them differently.
    """
    out = None
    for model, path in paths.items():
        df = spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)
        df = df.toDF(*[c.lstrip("﻿") for c in df.columns]).withColumn("model", F.lit(model))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no prediction files given")
    return out
