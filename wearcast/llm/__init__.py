"""Prepare large text corpora as training data for language models.

A documents table has ``doc_id`` and ``text`` columns. Every operator processes full texts, accepts any Spark
source, and checkpoints data that must be durable to the directory set by ``spark.checkpoint.dir``. The rest of
the library does not depend on this subpackage.
"""
