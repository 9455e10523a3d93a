"""clickwise: click-prediction pipelines for ad-impression logs on Apache Spark.

The library cleans raw impressions, encodes them into a 402-slot feature vector,
weights the rare clicks, trains and evaluates classifiers, and scores new
impressions, batch or streaming. Every step is a DataFrame transformation or a
stock ``pyspark.ml`` stage, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (cleaning rules, interest taxonomy, hashing)
* ``operators``  DataFrame -> DataFrame steps (cleaning, dictionaries, features,
  class balance, profiling, evaluation, classifiers)
* ``sources``    JSON Lines parsing, CSV output, model persistence
* ``plans``      end-to-end jobs (prepare features, train, score, holdout)
* ``streaming``  Structured Streaming versions of ingest, scoring and balance
* ``jobs``       one function per named job, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
