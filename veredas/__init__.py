"""veredas: Spark-native curation and outcome analytics for messy operational tables.

The package turns raw all-text exports into typed, deduplicated and validated tables, then runs
conversion, retention, group-comparison and propensity-score analyses on them. Everything is
expressed with the DataFrame API so that Catalyst can push filters and projections into the
Parquet scans and plan shuffles itself.

Subpackages:

* ``functions``  column-expression builders: white space, comparison keys, dictionaries, dates,
  numbers and rounding.
* ``sources``    scans of raw tables with their file order, landing, and Parquet/CSV sinks.
* ``operators``  generic table operators: first-per-key deduplication, distributed exact
  quantiles and ranks, ROC AUC, profiling, contract evaluation, model preparation.
* ``plans``      the school domain: dictionaries, column specifications, curation, audits,
  analyses and the propensity model, each as a function of ``(spark, source_dir)``.
* ``streaming``  incremental landing of arriving files and running aggregates over them.
* ``llm``        jobs that prepare text for training language models, on their own.
"""

__version__ = "0.1.0"
