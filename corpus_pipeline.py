"""From raw documents to training sequences: the corpus stages in order.

Each stage takes (spark, docs, base_dir), where ``base_dir`` holds the ``labels`` and
``benchmark`` tables, and works on what the stage before it kept. All but the last return the
columns of ``docs``, whatever they are besides ``doc_id`` and ``text``.

Stages drop documents by ``doc_id``. Where rows share an id, all of them go if one has to; a
row without an id always stays. A null text counts as empty: all such rows are copies of each
other, and one of those that the classifier accepts is kept. Without documents every stage
returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import decontamination, exact_dedup, near_dedup, packing, quality
from contrail.llm.jobs import tokenizer_file
from contrail.llm.texts import delete_folder, new_folder, read_benchmark, read_documents, read_labels, without


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.quality_scores(docs, read_labels(spark, base_dir))
    return without(docs, scores.where("predicted = 0").select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each near-duplicate group."""
    return without(docs, near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.contaminated(docs, read_benchmark(spark, base_dir))
    return without(docs, found.where("contaminated").select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies ``STAGES`` to the documents of ``base_dir``.

    Each stage's result is written to a new folder under the cluster's checkpoint folder and
    read again, so a stage never repeats the ones before it. A folder is deleted once the next
    stage is written; the last one holds the rows that are returned.
    """
    folder = new_folder(spark, "corpus")
    docs, before = read_documents(spark, base_dir), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete_folder(spark, before)
        before = path
    return docs
