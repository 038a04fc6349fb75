"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the output of
the previous stage. All stages but the last preserve the input columns, including extra columns of any name. Empty
input produces empty output. Run it as a job with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.boilerplate_lines import remove_boilerplate_lines
from wearcast.llm.decontamination import drop_contaminated, find_benchmark_matches
from wearcast.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    stored,
)
from wearcast.llm.language import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from wearcast.llm.packing import chunk_documents, pack_pieces
from wearcast.llm.reports import is_held_out, read_table
from wearcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from wearcast.operators.partitions import repartition_if_small
from wearcast.session import build_session

MIN_LANGUAGE_SCORE = 0.3

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    Retained rows are unchanged, including duplicates. Without labelled training rows, keep all texts with a letter.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if model is None:
        return docs.filter(has_letter())
    predictions = identify_languages(
        alias_passthrough_columns(_prepare_for_python_tasks(docs), "text"), model
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return restore_passthrough_columns(predictions.filter(is_known_language), docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, recompute ``n_chars``, and drop boilerplate-only documents.

    Documents with no lines removed are unchanged, including those with a null source or null or empty text.
    Duplicate rows count as separate pages.
    """
    cleaned = remove_boilerplate_lines(
        alias_passthrough_columns(docs, "text", "source", "n_chars")
    )
    is_changed = F.col("n_lines_removed") > 0
    with_lengths = cleaned.withColumn(
        "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    )
    return restore_passthrough_columns(
        with_lengths.filter(~is_changed | F.col("text").rlike(r"\S")), docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row with the smallest doc_id in each SimHash group.

    Null and empty texts form one group. A null doc_id is kept only if its group has no non-null doc_id.
    """
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(_prepare_for_python_tasks(docs))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Keep null or empty texts and duplicates."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs, their checksum, its sequence ID and its offset in the sequence.

    Every row is packed, including duplicates. A null or empty text produces only the EOS token.
    """
    return pack_pieces(chunk_documents(_prepare_for_python_tasks(docs))).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing intermediate results to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _prepare_for_python_tasks(docs: DataFrame) -> DataFrame:
    """Repartition small inputs to use all cores, and set a small Arrow batch size unless one is already configured.

    The stages share executors, so the JVM heap is fully expanded by the last stage. Each task holds several off-heap
    copies of a batch, and Spark's default batch size would leave too little memory for the Python workers.
    """
    if docs.sparkSession.conf.get(_BATCH_SIZE_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)
    return repartition_if_small(docs, "doc_id")


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output)
