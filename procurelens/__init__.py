"""procurelens: Spark jobs for public purchasing records and plain-text word counts.

The package is organised the way a Spark job is written:

* ``sources``   - readers and writers: Parquet tables, raw extract lines, CSV, JDBC, text.
* ``functions`` - column expressions built from Spark built-ins (cell cleaning, tokenizers, money sums).
* ``operators`` - DataFrame -> DataFrame building blocks (reports, ordered ids, pair counts, sketches, models).
* ``plans``     - the jobs themselves, each a function of ``(spark, folder)`` over the tables in ``folder``.
* ``streaming`` - Structured Streaming versions of the jobs that must survive restarts.

Any job runs from the command line too: ``python -m procurelens purchases.count_by_item_type FOLDER OUTPUT``.
"""

__all__ = ["session"]
