"""tidepool: product-event analytics on Apache Spark.

The package syncs an operational events table into a Parquet lake, flattens
the JSON columns of every event into a typed gold table, derives business
metrics and per-user features, and runs neighbour search, k-means clustering
and PCA over those features.  Every job is a DataFrame plan that Spark
partitions, shuffles and optimises; nothing is collected to the driver except
bounded results such as a high-water mark or a handful of model parameters.

Layout:

* ``tidepool.sources``    readers and the Parquet lake (tables, versions, commits)
* ``tidepool.functions``  column expressions: JSON fields, lenient casts, rounding
* ``tidepool.operators``  DataFrame -> DataFrame jobs (gold, metrics, features,
                          sync, data quality, similarity, clustering)
* ``tidepool.plans``      end-to-end jobs of (spark, data_dir) that read tables
                          and chain the operators
* ``tidepool.streaming``  Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
