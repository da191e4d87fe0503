"""Token ids of whole texts from a tokenizer file, with words looked up once.

Byte-pair tokenizers treat every word of a text on its own, so the ids of a
text are the ids of its words, joined.  Corpora repeat most of their words;
``TextEncoder`` remembers the ids of each word it has met and asks the
tokenizers library only for new ones.  The ids equal ``Tokenizer.encode`` of
the whole text.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from tokenizers import Tokenizer

# How byte-level tokenizers cut a text into words when their file gives no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space besides space, tab and line ends: such texts are encoded as a whole.
RARE_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Runs of white space, which words cut at single spaces would tear apart.
SPACE_RUNS = ("  ", " \n", "\n ", "\n\n", "\t", "\r")
MAX_WORDS = 500_000
MAX_WORD_CHARS = 200


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes
    for themselves, the others for code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


SPACE_LETTER = chr(_byte_letters()[ord(" ")])


class _UnknownLetter(Exception):
    """A word has a character that Python's Unicode tables lack, so its case and kind are not known here."""


class _Known(dict):
    """Ids by piece of text; a piece it lacks is learnt at its first look-up."""

    def __init__(self, learn):
        super().__init__()
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        if len(piece) <= MAX_WORD_CHARS:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``tokenizer_json`` is the content of a tokenizer file.  At most
    ``MAX_WORDS`` words are remembered; beyond that it starts afresh.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words = _Known(self._word)
        self.pieces = _Known(self._piece)
        spec = json.loads(tokenizer_json)
        self.added = [t["content"] for t in spec["added_tokens"]]
        steps = spec["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        normal = spec["normalizer"] or {}
        normal = [n["type"] for n in normal.get("normalizers", [normal] if normal else [])]
        split = [s["pattern"]["Regex"] for s in steps if s.get("type") == "Split"]
        by_word = steps[-1].get("type") == "ByteLevel" and normal in ([], ["NFC", "Replace", "Lowercase"])
        self.pattern = regex.compile(split[0] if split else BYTE_LEVEL_WORDS) if by_word else None
        self.folds = bool(normal)
        # Letters, and letters before a full stop or comma, need no pattern to find their words.
        self.lead = " " if self.pattern and self.pattern.findall(" a") == [" a"] else ""
        self.plain = self.pattern is not None and self.pattern.findall(" ab, ä.") == [self.lead + "ab", ",", self.lead + "ä", "."]
        self.marks = {m: self._word(m) for m in ",."} if self.plain else {}

    def _fold(self, text: str) -> str:
        if self.folds:
            text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
            return text.lower()
        return text

    def _word(self, word: str) -> bytes:
        if word.isascii() and word[1:].isalpha():
            spelled = SPACE_LETTER + word[1:] if word[0] == " " else word
        else:
            if not word.isprintable() and any(unicodedata.category(c) == "Cn" for c in word):
                raise _UnknownLetter
            spelled = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _cut(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def _piece(self, piece: str) -> bytes:
        """Ids of what follows a single space, or of a line's first word with its line end."""
        if self.plain:
            if piece.isalpha():
                return self._word(self.lead + piece)
            if piece[-1:] in self.marks and piece[:-1].isalpha():
                return self.pieces[piece[:-1]] + self.marks[piece[-1]]
        return self._cut(piece if piece[:1] == "\n" else " " + piece)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _text(self, text: str) -> bytes:
        if self.pattern is None or any(t in text for t in self.added) or RARE_SPACE.search(text):
            return self._whole(text)
        folded = self._fold(text)
        try:
            if any(run in folded for run in SPACE_RUNS):
                return self._cut(folded)
            first, *rest = folded.replace("\n", " \n").split(" ")
            return self._cut(first) + b"".join(map(self.pieces.__getitem__, rest))
        except _UnknownLetter:
            return self._whole(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        out = []
        for text in texts:
            for known in (self.pieces, self.words):
                if len(known) > MAX_WORDS:
                    known.clear()
            out.append(self._text(text or ""))
        return out


def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker process; it runs many tasks, which share the words it has met."""
    kept = sys.modules.setdefault("_text_encoders", types.ModuleType("_text_encoders"))
    key = str(hash(tokenizer_json))
    if not hasattr(kept, key):
        setattr(kept, key, TextEncoder(tokenizer_json))
    return getattr(kept, key)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file; sent along with the tasks, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_path(file_name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``rows`` rows, so that a task holds few long texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
