"""The corpus operators applied to whole tables of an input folder.

Each function takes the session and the folder holding ``documents`` (and ``labels`` and
``benchmark`` where needed) and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (decontamination, embedding_dedup, exact_dedup, infilling, licenses, near_dedup, packing, pii,
                          quality, secrets, sharding, toxicity)
from contrail.llm.texts import delete_folder, new_folder, read_benchmark, read_documents, read_labels
from contrail.sources.tables import read_table


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labelled ones."""
    return quality.quality_scores(read_documents(spark, base_dir), read_labels(spark, base_dir))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic, by way of two narrower categories.

    Abuse in junk and abuse in ordinary prose are told apart by the labels' quality.
    """
    labels = read_labels(spark, base_dir)
    abuse = F.col("toxic") == 1
    labels = labels.select("doc_id", (abuse & (F.col("quality") == 0)).alias("abusive_junk"),
                           (abuse & (F.col("quality") == 1)).alias("abusive_prose"), abuse.alias("toxicity"))
    return toxicity.toxicity(read_documents(spark, base_dir), labels, ["abusive_junk", "abusive_prose", "toxicity"])


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of the benchmark."""
    return decontamination.contaminated(read_documents(spark, base_dir), read_benchmark(spark, base_dir))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_documents(spark, base_dir))


def leaked_secrets(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, scanned once for each distinct text.

    ``ledger`` is a folder that keeps what was scanned: later runs with the same folder scan
    only texts that are new to it. Without one, this run's ledger is deleted at its end.
    """
    docs = read_documents(spark, base_dir)
    used = ledger or new_folder(spark, "ledger")
    secrets.scan_unseen(docs, used)
    findings = secrets.findings_by_document(docs, used)
    if not ledger:
        delete_folder(spark, used)
    return findings


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards whose numbers of documents differ by at most one."""
    return sharding.shard_documents(read_documents(spark, base_dir), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of 4096; one row per piece."""
    return packing.pack(read_documents(spark, base_dir), tokenizer_file())


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its group of equal texts and which document of it stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, base_dir))


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, disguised or not."""
    return pii.personal_data(read_documents(spark, base_dir))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_mentions(read_documents(spark, base_dir))


def infilling_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document was rearranged for fill-in-middle training, with digests of the result and of the way back."""
    output, form = F.col("output"), F.col("form")
    return infilling.fill_in_middle(read_documents(spark, base_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infilling.restored(output, form), 256).alias("restored_sha256"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return embedding_dedup.similar_vectors(read_table(spark, base_dir, "embeddings"))
