"""Fast exact token ids from a ``tokenizers`` file, by remembering the ids of pieces.

A text is cut before every white-space character that stands between two other
characters. Byte-level and word-level BPE never join characters across such a
cut, so a text's ids are its pieces' ids in a row, and a piece that was seen
before costs one dictionary lookup. Texts with runs of white space are cut
before each run instead.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# The characters with Unicode's White_Space property, which is what the tokenizers' \s matches.
_SPACE = "\t-\r \x85\xa0  -     　"
_RUN = re.compile(f"[{_SPACE}][{_SPACE}]|\0")
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Marks that end a word and are cut from it together; an apostrophe may belong to the word.
_MARKS = ".,;:!?*#$%&"
# Byte-level BPE writes each byte as a character: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_LONGEST_KEPT = 40
_KEPT_PIECES = 800_000


class PieceIds(dict):
    """Maps a piece to its ids as little-endian unsigned 32-bit integers, encoding it when first met.

    A key that starts with a line feed stands for itself, one that starts with
    a null character for what follows that character, and any other for the
    key behind a space.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower = self.tokenizer.normalizer is not None
        # Plain Latin words can go straight to the BPE model if a probe shows that the ids agree.
        probes = (" Probing", " a", "Unlikeliest", "x", " Élève", "ñandú")
        self.direct = all(self._word(w) == self._encode(w) for w in probes)

    @staticmethod
    def _value(ids: list[int]):
        return array("I", ids).tobytes()

    def _encode(self, piece: str):
        return self._value(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _word(self, piece: str):
        word = piece.strip(" ").lower() if self.lower else piece
        if not word.isascii() or word[0] == " ":
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._value([t.id for t in self.tokenizer.model.tokenize(word)])

    def __missing__(self, key: str):
        first, bare = key[:1], key[1:]
        word = key.rstrip(_MARKS) if key[-1:] in _MARKS else key
        if 1 < len(word) < len(key) and word[-1].lower()[-1].isalpha():
            ids = self[word] + self["\0" + key[len(word) :]]
        elif first == "\n" and bare[:1].isalpha():
            ids = self["\0\n"] + self["\0" + bare]
        else:
            piece = bare if first == "\0" else key if first == "\n" else " " + key
            letters = piece[piece[:1] == " " :]
            # Letters below U+0250 are in composed form already; one of them isn't a single letter in lower case.
            plain = self.direct and letters.isalpha() and (letters.isascii() or max(letters) < "\u0250" and "\u0130" not in letters)
            ids = self._word(piece) if plain else self._encode(piece)
        if len(key) <= _LONGEST_KEPT:
            if len(self) >= _KEPT_PIECES:
                self.clear()
            self[key] = ids
        return ids

    @staticmethod
    def keys_of(text: str | None) -> list[str]:
        if not text:
            return []
        if _RUN.search(text):
            return ["\0" + piece for piece in _PIECES.findall(text)]
        keys = text.replace("\n", " \n").split(" ")
        keys[0] = "\0" + keys[0]
        return keys

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text, four bytes each; none for null or empty text."""
        return b"".join(map(self.__getitem__, self.keys_of(text)))


class PieceLengths(PieceIds):
    """As :class:`PieceIds`, with numbers of ids instead of the ids.

    ``frequent`` holds the lengths of frequent keys; it is asked before the tokenizer.
    """

    _value = staticmethod(len)

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        super().__init__(path)
        self.frequent = frequent or {}

    def __missing__(self, key: str) -> int:
        known = self.frequent.get(key)
        return super().__missing__(key) if known is None else known

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.keys_of(text)))


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    """The worker process's own :class:`PieceIds` for a tokenizer file, kept between tasks."""
    return PieceIds(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
