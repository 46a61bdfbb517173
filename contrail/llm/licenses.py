"""Finding licence notices in documents, misspelt ones included.

A notice with at most k edits, cut into k + 1 pieces, keeps one piece intact. So the pieces
are searched as they are, which is fast, and only around a hit does the bounded-error search
of the regex library decide whether the notice stands there and where. What tells licences
apart, versions and short codes, has to stand there without an edit.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from contrail.llm.texts import id_and_bytes

# Phrases that count as a licence mention wherever their words follow one another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices, in lower case with single spaces between words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}
CHARACTERS_PER_ERROR = 15
# Versions and codes, which differ between licences.
TELLING = re.compile(r"\b(mit|nc|sa|nd|[0-9]+(?: [0-9]+)*)\b")

# Lower-cases A-Z and blanks every other ASCII character but digits and letters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Notice:
    """A notice to search with up to ``errors`` edits of single characters outside its version and codes."""

    def __init__(self, text: str, label: str):
        self.label, self.size = label, len(text)
        self.errors = len(text) // CHARACTERS_PER_ERROR
        cuts = [len(text) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.seeds = [(a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        self.minor = " 0" if text.endswith(" 0") else ""  # may be missing: "version 2" is 2.0
        parts = TELLING.split(text.removesuffix(self.minor))
        pattern = "".join(rf"(?<![0-9])(?<![0-9] ){part}" if k % 2 else f"(?:{part}){{e<={self.errors}}}"
                          for k, part in enumerate(parts) if part)
        self.pattern = regex.compile(f"(?b){pattern}({self.minor})?".encode())

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of each place in a text of single-spaced words."""
        found = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = max(0, at - offset - self.errors)
                m = self.pattern.search(text, start, at - offset + self.size + self.errors)
                if m:
                    missing = 0 if m[1] is not None else len(self.minor)
                    errors = sum(m.fuzzy_counts) + missing
                    # A version that goes on is another one.
                    after = text[m.end():m.end() + 2]
                    other = text[m.end() - 1:m.end()].isdigit() and (after[:1].isdigit() or missing and after[1:].isdigit())
                    if errors <= self.errors and not other:
                        found.add((m.start(), m.end(), errors))
                at = text.find(seed, at + 1)
        yield from found


SEARCHES = [Notice(text, label) for text, label in NOTICES.items()]


def notices_in(text: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, similarity) of the notices; of overlapping ones the most similar."""
    found = [(e / n.size, a - b, a, b, n.label) for n in SEARCHES for a, b, e in n.find(text)]
    chosen: list[tuple[int, int, str, float]] = []  # in order and apart, so only neighbours can overlap
    for difference, _, a, b, label in sorted(found):
        k = bisect_left(chosen, (a,))
        if (k == 0 or chosen[k - 1][1] <= a) and (k == len(chosen) or b <= chosen[k][0]):
            chosen.insert(k, (a, b, label, 1 - difference))
    return chosen


def scan_text(data: bytes) -> tuple:
    """The columns of ``license_mentions`` after the id, for one UTF-8 text."""
    words = data.translate(_WORD_BYTES).split()
    text = b" %s " % b" ".join(words)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        at = text.find(sought := b" %s " % phrase.encode())
        while at >= 0:
            places.append(at)
            base.add(label)
            at = text.find(sought, at + 1)
    notices = notices_in(text)
    # Every word has a blank before it.
    blanks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) if places or notices else None
    word_at = lambda place: int(np.searchsorted(blanks, place, "right")) - 1
    notices = [(word_at(a), word_at(b - 1) + 1, label, similarity) for a, b, label, similarity in notices]
    labels = base | {label for _, _, label, _ in notices}
    score = 1.0 if places else max((s for *_, s in notices), default=0.0)
    return (len(words), len(places), word_at(min(places)) if places else None, word_at(max(places)) if places else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), score,
            ",".join(f"{label}:{a}:{b}" for a, b, label, _ in notices))


def license_mentions(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every document.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters, counted from
    0. Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score,
    notices): the places of ``PHRASES`` with the words where the first and last begin (null
    without any), their labels, those labels together with the ones of ``NOTICES`` found, the
    similarity of the best match (1 for a phrase, 0 for none) and the notices as
    label:first word:end. A null text counts as empty; rows repeating an id are each reported.
    """
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "notices": pa.string()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(scan_text(x.as_py()) for x in batch.column(1)))) or [[]] * len(columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found, columns.values())], names=["doc_id", *columns])

    source = id_and_bytes(docs)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
                                   "base_labels string, labels string, score double, notices string")
