"""clickwise: ad click prediction on Spark.

Reads ad impressions (typed tables or raw JSON Lines), cleans them (parts of the
day, operating-system names, bid-floor quartile buckets, placeholders for
missing values), builds category vocabularies and feature vectors, trains
logistic-regression and random-forest click models with ``pyspark.ml``, scores
impressions with saved models, reports model quality and traffic as
DataFrames, and exports predictions as CSV.  Every step is a Spark DataFrame
plan, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
