"""Profiling jobs over the development rows of ``homes``.

Every job takes ``(spark, data_dir)``, reads the tables of that folder and
returns a lazy DataFrame.  Development rows are the rows whose sale is not
held out; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import profile
from tabreg.operators.drift import feature_drift
from tabreg.plans.context import Workflow
from tabreg.spec import HOMES, SKEW_COMPARISON_COLUMNS


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, type and non-null count of every column of the dev rows."""
    return profile.table_overview(Workflow(spark, data_dir).dev())


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated dev rows: whole row, without the key, features only."""
    return profile.duplicate_counts(Workflow(spark, data_dir).dev())


def near_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features dominated by one value."""
    return profile.near_constant(Workflow(spark, data_dir).dev())


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per feature with nulls."""
    return profile.missing_summary(Workflow(spark, data_dir).dev())


def true_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts without structural nulls (absent pool, garage, basement...)."""
    return profile.true_missing_summary(Workflow(spark, data_dir).dev())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category frequencies before and after structural labelling."""
    return profile.value_counts(Workflow(spark, data_dir).dev())


def describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics and skew of the sale price and its log."""
    return profile.describe_target(Workflow(spark, data_dir).dev())


def iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of price and log price with counts outside."""
    return profile.iqr_summary(Workflow(spark, data_dir).dev())


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev sales outside the log-price fences."""
    return profile.iqr_outliers(Workflow(spark, data_dir).dev())


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale type by sale condition counts with margins."""
    return profile.crosstab_margins(Workflow(spark, data_dir).dev())


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, median and mean price per sale type and condition."""
    return profile.group_summary(Workflow(spark, data_dir).dev())


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric feature with log price, ranked."""
    return profile.target_correlations(Workflow(spark, data_dir).dev())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of log price and its 15 strongest numeric correlates."""
    return profile.correlation_matrix(Workflow(spark, data_dir).dev())


def eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-price variance share explained by each categorical feature."""
    return profile.eta_squared(Workflow(spark, data_dir).dev())


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of every pair of categorical features."""
    return profile.cramers_v_matrix(Workflow(spark, data_dir).dev())


def skew_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skew of six area features before and after log1p."""
    return profile.skew_comparison(Workflow(spark, data_dir).dev(), SKEW_COMPARISON_COLUMNS)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, minimum, nulls, zeros and skew per numeric feature."""
    return profile.numeric_profile(Workflow(spark, data_dir).dev())


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histograms of price and log price."""
    return profile.histogram(Workflow(spark, data_dir).dev())


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of log price per neighborhood."""
    return profile.box_stats(Workflow(spark, data_dir).dev())


def approx_describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences of log price for very large tables."""
    return profile.approx_describe_target(Workflow(spark, data_dir).dev())


def price_per_sqft_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square foot of living area per neighborhood and sale year."""
    return profile.price_per_sqft(Workflow(spark, data_dir).dev())


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the listings has shifted from the sales that models learn from."""
    wf = Workflow(spark, data_dir)
    found = feature_drift(wf.homes.dropDuplicates(), wf.listings, HOMES.numeric(wf.homes), HOMES.categorical(wf.homes))
    return found.withColumnsRenamed({"base_null_pct": "sales_null_pct", "new_null_pct": "listings_null_pct"})
