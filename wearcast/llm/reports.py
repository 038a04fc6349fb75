"""Reports that run each corpus operator with default settings on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.boilerplate_lines import remove_boilerplate_lines
from wearcast.llm.decontamination import contamination_report, find_benchmark_matches
from wearcast.llm.exact_copies import find_exact_duplicates
from wearcast.llm.frames import stored
from wearcast.llm.language import fit_language_model, identify_languages
from wearcast.llm.main_text import extract_main_text
from wearcast.llm.packing import chunk_documents, pack_pieces
from wearcast.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from wearcast.llm.repeated_spans import remove_repeated_spans
from wearcast.llm.simhash import find_near_duplicate_groups
from wearcast.llm.token_files import read_token_files, write_token_files
from wearcast.operators.partitions import repartition_if_small
from wearcast.sources.workspace import make_unique_path

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of doc_ids held out from training. Null doc_ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's offset, length and checksum."""
    path = make_unique_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model fitted on the training split."""
    statistics = stored(
        compute_text_statistics(_documents(spark, data_dir)), "text-statistics"
    )
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(statistics, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(
        documents,
        find_benchmark_matches(documents, read_table(spark, data_dir, "benchmark")),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated spans and a SHA-256 digest of the remaining words."""

    def summarise_removals(cleaned: DataFrame) -> DataFrame:
        return cleaned.withColumn(
            "kept", F.array_remove(F.split(F.ifnull("text", F.lit("")), r"\s"), "")
        ).select(
            "doc_id",
            (F.size("kept") + F.col("n_removed")).alias("n_words"),
            "n_removed",
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )

    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        finish=summarise_removals,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    packed = pack_pieces(chunk_documents(_documents(spark, data_dir))).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_languages(_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
