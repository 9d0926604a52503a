"""retentia: subscriber-retention analytics on Spark.

The library cleans monthly customer extracts, keeps a current-state customer
table, derives churn features, encodes and scales model inputs, trains and
compares churn classifiers with MLlib, estimates and segments lifetime value,
explains linear churn scores, and scores customers from tables or request
streams.  Every operator is a DataFrame -> DataFrame function (or a
``pyspark.ml`` stage) built from native Spark expressions.
"""

__version__ = "0.1.0"
