"""Fill-in-middle transformation: documents cut in three so that a model learns to write the middle.

The places where a text may be cut form a set of character offsets, held like a Roaring
bitmap: offsets that share their upper 16 bits lie in one container, an array of the lower
halves, a bitmap, or runs, whichever is smallest. Cumulative cardinalities find the container
that holds the n-th offset, and a local select finds the offset in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import id_and_text

CONTAINER = 1 << 16
# Marks before the prefix, the suffix and the middle of a transformed text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class BoundarySet:
    """A set of offsets (ascending, distinct) that answers which one is the n-th."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // CONTAINER
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[starts]
        self.before = np.append(starts, len(offsets))  # offsets in earlier containers
        self.containers = [self._container(x) for x in np.split((offsets % CONTAINER).astype(np.uint16), starts[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray]:
        first = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
        if 4 * len(first) < min(2 * len(low), CONTAINER // 8):
            # Runs: their first values, and how many values came before each run.
            return "runs", np.stack([low[first].astype(np.int32), first.astype(np.int32)])
        if 2 * len(low) <= CONTAINER // 8:
            return "array", low
        bits = np.zeros(CONTAINER, bool)
        bits[low] = True
        return "bitmap", np.packbits(bits)

    def select(self, n: int) -> int:
        """The n-th smallest offset, from 0."""
        at = int(np.searchsorted(self.before, n, "right")) - 1
        kind, data = self.containers[at]
        n -= int(self.before[at])
        if kind == "array":
            low = data[n]
        elif kind == "runs":
            run = int(np.searchsorted(data[1], n, "right")) - 1
            low = data[0][run] + n - data[1][run]
        else:
            counted = np.cumsum(np.bitwise_count(data), dtype=np.int64)
            byte = int(np.searchsorted(counted, n, "right"))
            inside = n - (int(counted[byte - 1]) if byte else 0)
            low = 8 * byte + np.flatnonzero(np.unpackbits(data[byte:byte + 1]))[inside]
        return int(self.high[at]) * CONTAINER + int(low)


def boundaries(text: str, unit: str = "word") -> BoundarySet:
    """The offsets, in code points, between the units of ``text``, its start and end included.

    A word takes the white space before it along; white space at the end is a unit of its own.
    With ``unit`` "character" a text may be cut anywhere.
    """
    if unit == "character":
        return BoundarySet(np.arange(len(text) + 1))
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    space = (code == 0x20) | ((code >= 0x09) & (code <= 0x0D))
    ends = np.append(~space[:-1] & space[1:], True)[:len(code)]
    return BoundarySet(np.append(0, np.flatnonzero(ends) + 1))


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th (from 0) of eight 32-bit draws that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   unit: str = "word") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    ``n`` counts the units of the text. ``percent`` of the documents are cut at two boundaries
    drawn by their id and written as prefix, suffix, middle (form ``psm``) or, for
    ``suffix_first_percent`` of them, suffix, prefix, middle (``spm``), each part after its mark.
    The others, empty texts and texts that contain a mark stay as they are (``plain``, with null
    lengths). A null text counts as empty; a null id draws as empty text; rows that repeat an id
    are cut at the same ranks. Only three numbers a document come back from Python, so a very
    long text is read there but not copied.
    """
    @F.pandas_udf("n long, prefix long, middle long")
    def cut_points(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        found = []
        for t, a, b in zip(text, first, second):
            offsets = boundaries(t, unit)
            n = len(offsets) - 1
            low, high = sorted((int(a) % (n + 1), int(b) % (n + 1)))
            start = offsets.select(low)
            found.append((n, start, offsets.select(high) - start))
        return pd.DataFrame(found, columns=["n", "prefix", "middle"])

    text, doc_id = F.col("text"), F.col("doc_id")
    cut = id_and_text(docs).withColumn("cut", cut_points("text", _draw(doc_id, seed, 0), _draw(doc_id, seed, 1)))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (_draw(doc_id, seed, 2) % 100 >= percent), "plain")
            .when(_draw(doc_id, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, size = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    head = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), prefix))
    tail = F.concat(F.lit(SUFFIX), F.substring(text, prefix + size + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, prefix + 1, size))
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "cut.n", "form", F.when(is_cut, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.middle")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(head, tail, middle))
        .when(F.col("form") == "spm", F.concat(tail, head, middle)).otherwise(text).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
