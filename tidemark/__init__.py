"""tidemark: keep partitioned tables in step with change-data-capture feeds on Spark.

The library is organised by what each part does:

* ``sources``    reading feeds with their declared schemas, and catalog tables
                 (scan, ensure, partitioned write, partition drop and replace);
* ``functions``  column expressions shared by the jobs (null-safe keys, packed ids);
* ``operators``  pure ``DataFrame -> DataFrame`` steps: version choice, tombstones,
                 the merge of a change set into a target, key patches, validation;
* ``plans``      the jobs themselves, each a function of ``(spark, data_dir)``;
* ``streaming``  the same jobs driven by Structured Streaming.
"""

from tidemark.specs import FeedSpec, SyncOptions, TableSpec

__all__ = ["FeedSpec", "SyncOptions", "TableSpec"]
__version__ = "0.1.0"
