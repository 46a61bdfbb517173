"""Fill-in-middle against a plain version, on small texts made up here."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm.infilling import BoundarySet, boundaries, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", " ", "word", " two  words ", "line\nline\n\n", "mark <S> inside", "é ü \U0001f600 x", "<", "a <P", "S> b", None]


@pytest.mark.parametrize("offsets", [
    np.arange(5), np.array([0, 3, 70_000, 70_001, 400_000]), np.arange(0, 300_000, 5), np.arange(200_000),
    np.concatenate([np.arange(100), np.arange(65_000, 66_000), np.arange(131_072, 190_000, 3)])])
def test_select_returns_every_offset_of_every_container_kind(offsets):
    held = BoundarySet(offsets)
    assert len(held) == len(offsets)
    ranks = np.unique(np.linspace(0, len(offsets) - 1, 997).astype(int))
    assert [held.select(int(n)) for n in ranks] == offsets[ranks].tolist()


def test_containers_take_the_smallest_form():
    kinds = [kind for kind, _ in BoundarySet(np.concatenate(
        [np.arange(0, 1000, 7), 65_536 + np.arange(0, 65_536, 5), 131_072 + np.arange(5000)])).containers]
    assert kinds == ["array", "bitmap", "runs"]


def plain_version(doc_id: int, text: str) -> tuple:
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, whether, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    if order % 100 < 80:
        return doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_as_drawn_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(200)] + [(500 + i, " ".join(map(str, range(i * 4000))), "x") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert {tuple(r)[:-1] for r in found} == {plain_version(i, t or "") for i, t, _ in rows}
    assert {(r["doc_id"], r["restored"]) for r in found} == {(i, t or "") for i, t, _ in rows}
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_characters_as_units_and_rows_without_an_id(spark):
    assert len(boundaries("abc d", "character")) == 6
    docs = spark.createDataFrame([(None, "abc d"), (None, "abc d"), (1, "xyz")], "doc_id int, text string")
    found = fill_in_middle(docs, percent=100, unit="character").collect()
    assert sorted(r["n"] for r in found) == [3, 5, 5] and "plain" not in {r["form"] for r in found}
