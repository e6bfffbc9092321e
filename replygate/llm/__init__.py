"""Training data preparation for language models: filtering, deduplication, scoring, mixing and packing.

Operators take DataFrames, read only their documented columns and return new tables keyed by ``doc_id`` or
``vec_id``, which avoids column name collisions. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
