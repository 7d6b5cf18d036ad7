"""Turning texts into token ids with a tokenizer file, inside Spark tasks."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: Entries that a worker keeps of each kind before it starts anew.
KEPT_WORDS = 700_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: White space other than the space and the newline.
_ODD_SPACE = re.compile(r"[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]")
#: A word of letters, or another run without white space, each with the space before it; or newlines.
_PIECES = re.compile(rf" ?[{_LETTERS}]+(?=[ \n.,]|\Z)| ?[^ \n]+|\n+(?!\S)|\n")
_WORD = re.compile(rf" ?[{_LETTERS}]+\Z")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next from 256."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Words(dict):
    """Ids of parts of a text, found when first asked for."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, word: str):
        ids = self[word] = self.find(word)
        return ids


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, adding no special tokens.

    Byte-level vocabularies never join a word with what follows the next space, so for
    them the ids of words are kept and reused. Texts with other white space or with a token
    added to the vocabulary (such as an end mark, which has one id), and other kinds of
    vocabulary, go through the tokenizer as a whole. The ids are the same.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None
            and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and not parts["model"].get("dropout")
        )
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        self.letters = _byte_letters()
        self.space = self.letters[ord(" ")]
        self.marks = {mark: self._whole(mark) for mark in ",.\n"}
        self.words = _Words(self._after_space)
        self.pieces = _Words(lambda piece: self._letters(piece) if _WORD.match(piece) else self._whole(piece))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, letters: str) -> bytes:
        """The ids of letters, perhaps after a space, which the vocabulary never splits before encoding."""
        written = letters.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()

    def _after_space(self, word: str) -> bytes | None:
        """The ids of what follows a space up to the next one, or none if white space there may join them."""
        if word.isascii() and word.isalpha():
            return array("I", [t.id for t in self.tokenizer.model.tokenize(self.space + word)]).tobytes()
        if word.isalpha():
            return self._letters(" " + word)
        if word[-1:] in self.marks and word[:-1].isalpha():
            return self.words[word[:-1]] + self.marks[word[-1]]
        line, newline, rest = word.partition("\n")
        if newline and line and rest:
            before, after = self.words[line], self._split(rest)
            return None if before is None or after is None else before + self.marks[newline] + after
        return self._split(" " + word) if word and word[0] != "\n" else None

    def _split(self, text: str) -> bytes | None:
        if not text or text[0] == "\n" or text[-1] == "\n" or _ODD_SPACE.search(text):
            return None
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(token in text for token in self.added):
            return self._whole(text)
        first, *rest = text.split(" ")
        head = self._split(first) if first else b""
        try:
            ids = None if head is None else head + b"".join(map(self.words.__getitem__, rest))
        except TypeError:  # a word marked as none
            ids = None
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.pieces) > KEPT_WORDS:
            self.pieces.clear()
        return self._whole(text) if ids is None else ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file, which must lie at that path on every machine."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
