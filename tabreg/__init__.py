"""tabreg: a PySpark engine for regression analytics on large keyed tables.

It profiles a labelled table, makes reproducible hash-ranked holdout and
fold splits, fits imputation and encoding inside each fold, cross-validates
linear, tree and network learners, blends them in log space and explains
them.  Every step is a Spark DataFrame job; only fitted statistics and model
parameters, never rows, reach the driver.
"""

__version__ = "0.1.0"
