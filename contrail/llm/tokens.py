"""Token ids of texts, computed once for each distinct word."""

from __future__ import annotations

import os
from array import array

import regex
from tokenizers import Tokenizer

# How the word vocabulary splits a lower-cased text into pieces that are encoded alone.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Words of Latin letters and common punctuation: Unicode normalisation leaves them as they
# are, and Python and the tokenizer agree on their lower case.
PLAIN = regex.compile(r"[!-~\xa1-ɏ‐-‧‰-⁞€]*")
# What Python takes for white space and the tokenizer for marks.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
REMEMBERED_WORDS = 300_000
REMEMBERED_PIECES = 200_000
# The vocabulary writes each byte as one letter: printable Latin-1 ones as they are, the rest from U+0100 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(_UNPRINTABLE)}


class _Pieces(dict):
    """Ids of single pieces, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        letters = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        found = self[piece] = array("I", [t.id for t in self.encode(letters)]).tobytes()
        return found


class WordEncoder(dict):
    """Encodes texts with a vocabulary of whole words, remembering the ids of words seen.

    Equal to encoding each text with the tokenizer in ``path``, special tokens' names in a
    text being ordinary text. Pieces never cross white space, so a text's ids are those of
    its words in a row; words with characters outside ``PLAIN`` go to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.pieces = _Pieces(self.tokenizer)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        if not PLAIN.fullmatch(word):
            found = self._whole(word)
        elif low.isalpha():
            found = self.pieces[low]
        elif low[:-1].isalpha() and low[-1] in ".,":
            found = self.pieces[low[:-1]] + self.pieces[low[-1]]
        else:
            found = b"".join(map(self.pieces.__getitem__, PIECES.findall(low)))
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers in this machine's byte order."""
        if any(x in text for x in SEPARATORS):
            return self._whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
