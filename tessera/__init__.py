"""tessera: batch analytics on Spark DataFrames.

Mergeable price moments, artist tag analytics, least-squares regression with
contiguous cross-validation, a gradient-descent linear-regression estimator,
and TF-IDF / Word2Vec comment classification, all written against the public
DataFrame, Spark SQL and ``pyspark.ml`` APIs.
"""

__version__ = "0.1.0"
