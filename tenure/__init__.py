"""Churn and survival analytics on Spark.

The package turns restaurant account and table-session tables into per-customer
lifetimes and activity features, compares cohorts with Kaplan-Meier curves and
log-rank tests, trains a distributed random survival forest, scores customers
into survival curves and evaluates models with concordance and censoring-weighted
Brier scores. Every operator is a function from DataFrames to a DataFrame or a
``pyspark.ml`` stage, so a whole job stays one lazy plan until it is written.
"""

from tenure.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
