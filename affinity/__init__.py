"""affinity: item similarity and personalised ranking on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``affinity.sources``   readers and writers (catalog, ratings, titles, models, the document index)
* ``affinity.functions`` column expressions (vector math, score rounding, labels, chat payloads)
* ``affinity.operators`` relational and model operators (cleaning, embedding, exact and approximate
  top-k, factor-model scoring and least-squares steps, digest)
* ``affinity.plans``     table-level jobs that read a folder of Parquet tables and return a DataFrame
* ``affinity.streaming`` Structured Streaming versions of the catalog, index and serving jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
