"""rivulet: stream-processing jobs for topics, change feeds, sensor lines and text, on Spark.

Every job is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.

Packages:

* ``rivulet.sources``   - readers for landed topics, change feeds, socket lines and text files.
* ``rivulet.functions`` - column expressions (strict number parsing, Java-style split,
  JSON decoding and rendering, UTF-16 ordering).
* ``rivulet.operators`` - the jobs themselves: tokenizing and word counts, record parsing,
  change decoding, rule versions and the rule filter, topic bookkeeping, running counts.
* ``rivulet.plans``     - named end-to-end jobs over a folder of tables, ``(spark, base_dir)``.
* ``rivulet.streaming`` - Structured Streaming runners with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
