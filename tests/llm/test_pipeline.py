"""The corpus pipeline from documents to sequences, on small tables made up here."""

import os
import random

import pytest

import corpus_pipeline

TOPICS = ["rivers", "bridges", "harvests", "machines", "voyages", "markets", "gardens", "winters"]


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuvw"
    own = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(60)] + TOPICS
    return " ".join(rng.choices(own, k=words)).capitalize() + "."


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(999, 30)
    junk = {i: "$$$ click !!! " * (20 + i) for i in range(100, 160)}
    good = {i: prose(i) for i in range(100)}
    good |= {200: prose(1)[0].lower() + prose(1)[1:], 201: prose(2) + " End.", 202: f"{prose(3000)} {passage} {prose(3001)}", 203: None, 204: ""}
    rows = [*(good | junk).items(), (7, prose(7)), (None, prose(5000)), (None, junk[100])]
    spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, word int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(100), *junk]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_the_columns(spark, base):
    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is None, i)))
    accepted, distinct, apart, clean = map(set, kept)
    assert not accepted & set(range(100, 160)) and len(accepted & set(range(100))) > 95
    assert 1 not in distinct and 200 in distinct  # of equal texts the largest id stays
    assert len({2, 201} & apart) == 1 or {2, 201} <= apart
    assert 202 in apart and 202 not in clean and clean == apart - {202}
    assert kept[0].count(7) == kept[-1].count(7) == 2 and kept[-1].count(None) == 2  # shared ids go together; rows without one stay


def test_run_packs_what_is_left_and_deletes_its_folders(spark, base):
    found = corpus_pipeline.run(spark, base)
    folder = os.path.dirname(found.inputFiles()[0].removeprefix("file://").removeprefix("file:"))
    assert os.listdir(os.path.dirname(folder)) == [os.path.basename(folder)]
    ids = {r["doc_id"] for r in found.collect()}
    assert 202 not in ids and 3 in ids and not ids & set(range(100, 160))


def test_no_documents_give_no_sequences(spark, base, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
