"""Finding personal data, also where it is disguised, with spans in the original text.

Plain identifiers are found by their form. A second pass rewrites common disguises (look-alike
letters, spelled-out digits and dots, "name at host dot com") while recording where each rewritten part
came from, searches the rewritten text in the same way and maps what it finds back.
"""

from __future__ import annotations

import hashlib
import re
import string
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from contrail.llm.texts import id_and_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

MAILBOX = string.ascii_letters + string.digits + "._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝοαν", "aeopcyxijsdhqwoav"))
LOOK_ALIKES |= dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS"))
LOOK_ALIKES |= dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"))
LOOK_ALIKES |= {chr(0xFEE0 + k): chr(k) for k in range(0x21, 0x7F)}  # full-width forms
LOOK_ALIKES |= {chr(zero + k): str(k) for zero in (0x660, 0x6F0, 0x966) for k in range(10)}  # other digits
LOOKS_ALIKE = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")
TO_LATIN = str.maketrans(LOOK_ALIKES)
# Soft hyphen, zero-width space and joiners, word joiner, byte-order mark.
INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")

DIGIT_WORDS = {w: str(k) for k, w in enumerate("zero one two three four five six seven eight nine".split())}
DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
DIGIT_WORD_RUN = rf"{DIGIT_WORD}(?:[\s,-]{{1,2}}{DIGIT_WORD})"  # a quantifier has to follow
AT = r"(?:\s?[(\[{<]\s?at\s?[)\]}>]\s?)"
BRACKETED_DOT = r"(?:\s?[(\[{<]\s?dot\s?[)\]}>]\s?)"
DOT = rf"(?:{BRACKETED_DOT}|\sdot\s)"
LABELS = rf"(?:[\w-]{{1,63}}(?:{DOT}|\.))"
# Without any bracketed mark a host name has to end in one of these, so that prose is left alone.
TOP_LEVEL = r"(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu)\b"
ANY_ENDING = r"[a-z][\w-]{1,62}"
MAIL = (rf"(?<![\w.%+-])[\w.%+-]{{1,64}}(?:{AT}{LABELS}+{ANY_ENDING}|(?:\sat\s(?=[\w-]{{1,63}}{DOT})|@)"
        rf"(?:{LABELS}*[\w-]{{1,63}}{BRACKETED_DOT}{LABELS}*{ANY_ENDING}|{LABELS}+{TOP_LEVEL}))")
# Numbers, written or spelled, with dots between them.
NUMBER = rf"(?:{DIGIT_WORD_RUN}++|(?:[0-9]|{DIGIT_WORD})++)"
DOTTED = rf"(?<![a-z0-9])(?:plus\s)?{NUMBER}(?:(?:{DOT}|\.){NUMBER})+(?![a-z])"
# Spelled digits: many, or beside written ones. A single one after a written number may begin the
# next words ("call +1 555 0100 one more time"), so it counts only where the phrase ends.
AFTER_DIGIT = r"(?:(?<=[0-9])|(?<=[0-9][ .-])|(?<=[0-9][ )-][ (-]))"
BEFORE_DIGIT = r"(?=(?:\.|[ ()-]{0,2})[0-9])"
SPELLED = (rf"(?<![a-z])(?:plus\s)?(?:{DIGIT_WORD_RUN}{{6,}}|{DIGIT_WORD_RUN}*{BEFORE_DIGIT}"
           rf"|{AFTER_DIGIT}(?:{DIGIT_WORD_RUN}+|{DIGIT_WORD}(?=\s*(?:[^\w\s]|\Z))))(?![a-z])")
DISGUISES = re.compile(rf"(?P<mail>{MAIL})|{DOTTED}|{SPELLED}", re.I | re.A)
# A quick sign, in lower-cased text, that DISGUISES may match.
SUSPICIOUS = re.compile(rf"[(\[{{<]\s?at\s?[)\]}}>]|{DIGIT_WORD}(?:[\s,-]{{1,2}}{DIGIT_WORD}[\s,-]|[ ().-]{{0,2}}[0-9])"
                        rf"|[0-9][ ().-]{{0,2}}{DIGIT_WORD}")
MAIL_MARKS = re.compile(rf"(?P<at>{AT}|\sat\s)|(?P<dot>{DOT})", re.I)
NUMBER_MARKS = re.compile(rf"(?P<plus>plus\s)|(?P<dot>{DOT})|(?P<digit>{DIGIT_WORD})(?:[\s,-]{{1,2}}(?={DIGIT_WORD}))?", re.I)


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit test of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for host in MAIL_HOST.finditer(text):
        # The mailbox is what stands before the @, back to the last match, @ or other character.
        floor = max(end, text.rfind("@", end, host.start()) + 1)
        start = floor + len(text[floor:host.start()].rstrip(MAILBOX))
        if start < host.start():
            end = host.end()
            yield start, end


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find(text: str) -> dict[str, list[Span]]:
    """Spans of each kind: leftmost matches without overlaps, those that fail their test dropped."""
    cards = ((m.span(), _digits(m[0])) for m in CARD.finditer(text) if len(m[0]) >= 16)
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m.groups())],
        "card": [span for span, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }


class Rewritten:
    """A text with its disguises taken off; ``source`` maps spans back to the original."""

    def __init__(self, text: str):
        self.original = text
        self.parts: list[str] = []
        self.starts: list[int] = []  # of each part in the rewritten text
        self.sources: list[tuple[int, int, bool]] = []  # its original span, and whether it was copied
        self.size = self.done = 0
        text = text.translate(TO_LATIN)
        for m in DISGUISES.finditer(text):
            for mark in (MAIL_MARKS if m["mail"] else NUMBER_MARKS).finditer(text, *m.span()):
                new = {"at": "@", "dot": ".", "plus": "+"}.get(mark.lastgroup) or DIGIT_WORDS[mark["digit"].lower()]
                self._add(text[self.done:mark.start()], self.done, mark.start(), True)
                end = mark.end("digit") if mark.lastgroup == "digit" else mark.end()
                self._add(new, mark.start(), end, False)
                self.done = mark.end()
        self._add(text[self.done:], self.done, len(text), True)
        self.text = "".join(self.parts)

    def _add(self, part: str, start: int, end: int, copied: bool) -> None:
        if part:
            self.parts.append(part)
            self.starts.append(self.size)
            self.sources.append((start, end, copied))
            self.size += len(part)

    def source(self, span: Span) -> Span:
        found = []
        for at, last in ((span[0], False), (span[1] - 1, True)):
            k = bisect_right(self.starts, at) - 1
            start, end, copied = self.sources[k]
            found.append(start + at - self.starts[k] + last if copied else end if last else start)
        return found[0], found[1]


def _inside(span: Span, known: list[Span]) -> bool:
    """Whether one of the ``known`` spans, in order and apart, covers ``span``."""
    k = bisect_right(known, span[0], key=lambda s: s[0]) - 1
    return k >= 0 and span[1] <= known[k][1]


def disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans found only once disguises are taken off, less those inside a ``plain`` one of their kind.

    One that reaches beyond a plain span stays: the plain pattern saw only a part of it.
    """
    if INVISIBLE.search(text):
        # Without invisible characters; ``shown`` has the place that each of the others had.
        shown = array("q", (k for k, c in enumerate(text) if not INVISIBLE.match(c)))
        text = INVISIBLE.sub("", text)
        found = find(text)
        for kind, spans in disguised(text, found).items():
            found[kind] = found[kind] + spans
        return {kind: [s for a, b in spans if not _inside(s := (shown[a], shown[b - 1] + 1), plain[kind])]
                for kind, spans in found.items()}
    low = text.lower()
    if not ("dot" in low or SUSPICIOUS.search(low) or not text.isascii() and LOOKS_ALIKE.search(text)):
        return {}
    rewritten = Rewritten(text)
    return {kind: [s for s in map(rewritten.source, spans) if not _inside(s, plain[kind])]
            for kind, spans in find(rewritten.text).items()}


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): the numbers of plain
    identifiers, the digest of their spans written as kind:start:end (characters, end exclusive)
    by kind and start, joined by commas, and all spans in that form, disguised ones included. A
    null text counts as empty; rows repeating an id are each reported.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def written(found: dict[str, list[Span]]) -> str:
        return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(found.get(kind, ())))

    def report(text: str) -> tuple:
        plain = find(text)
        more = disguised(text, plain)
        every = {k: plain[k] + more[k] for k in KINDS} if more else plain
        return *(len(plain[k]) for k in KINDS), hashlib.sha256(written(plain).encode()).hexdigest(), written(every)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*[pa.int64()] * 4, pa.string(), pa.string()]
        for batch in batches:
            columns = list(zip(*(report(x.as_py()) for x in batch.column(1)))) or [[]] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=names)

    source = id_and_text(docs)
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scan, f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
