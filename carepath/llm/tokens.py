"""Token ids of whole texts, with each worker remembering the words it has met."""

from __future__ import annotations

import codecs
import functools
import json
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

REMEMBERED = 200_000     # words a worker keeps, and as many pieces of words: about 60 MB
LONGEST_REMEMBERED = 40  # characters
TOGETHER = 1 << 23       # characters of texts whose words are looked up at once
SPACE_AFTER_SPACE = re.compile(r"\s ")
WORD_START = re.compile(r"(?<=\S)(?= )")
PLAIN = re.compile(r"[!-~¡-ÿ]+")  # characters that no normalizer changes but for their case
# How a byte-level pre-tokenizer cuts text unless its file says otherwise.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_names() -> str:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is visible, else as one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return "".join(chr(b if b in visible else 256 + hidden.index(b)) for b in range(256))


BYTE_NAMES = _byte_names()


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _pieces_of(spec: dict) -> tuple[str, bool, str] | None:
    """(pattern of pieces, whether case is dropped, what stands before a word) of the kinds of tokenizer known here."""
    normal, cut = spec["normalizer"], spec["pre_tokenizer"]
    if not normal and cut and cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]:
        return BYTE_LEVEL_PIECES, False, " "
    kinds = [[part["type"] for part in whole.get(name, ())] for whole, name in ((normal or {}, "normalizers"), (cut or {}, "pretokenizers"))]
    if kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
        split, level = cut["pretokenizers"]
        spaces = normal["normalizers"][1]
        if (spaces["pattern"], spaces["content"]) != ({"Regex": r"\s+"}, " "):
            return None
        if split["behavior"] == "Removed" and split["invert"] and not level["use_regex"] and not level["add_prefix_space"]:
            return split["pattern"]["Regex"], True, ""
    return None


class Encoder(dict):
    """Ids as little-endian unsigned 32-bit integers, by the tokenizers library.

    Tokenizers never join what stands on both sides of a change from a
    non-space to a space, so a text's ids are those of its words, each with the
    space before it.  This dictionary is the mapping from words (without that
    space) to ids.  A word met first is cut into the pieces that the tokenizer
    never joins either, such as letters and punctuation, which repeat far more often
    than whole words; the library's model encodes each piece once.  Words of
    unusual characters, and all those of other kinds of tokenizer, go through the whole library.
    Where case and the kind of white space make no difference, texts of Latin-1 characters are brought
    to lower case and single lines first, so that fewer different words are met.
    Byte-level tokenizers tell line breaks from spaces, but join neither with what stands before it; for
    them a word that begins a line is one with the line break, and no space, before it.
    The name of a special token in a text gives that token's id, as by the library's default.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = json.loads(self._tokenizer.to_str())
        self._names = [token["content"].lower() for token in spec["added_tokens"]]
        special = "|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or r"(?!)"
        self._special = re.compile(special).search
        pattern, self._lower, self._before = _pieces_of(spec) or (None, False, "")
        self._cut = pattern and regex.compile(pattern).findall
        self._model = self._tokenizer.model
        # Byte-level tokenizers keep white space together, but for the last before a word.
        self._break = self._encode("\n") if self._before else b""
        self._spaces_together = re.compile(rf"\s\s(?:\s|\Z|{special})").search
        self._word_starts = re.compile(rf"(?=[ \n](?!{special})\S)").split
        # Marks that end a word are a piece of their own, whatever their number.
        self._marks = string.punctuation if self._cut and self._cut("a" + string.punctuation) == ["a", string.punctuation] else ""
        # Without a space before it, a piece is a word like others, and one mapping has the room of two.
        self._pieces, self._room = ({}, REMEMBERED) if self._before or not self._cut else (self, 2 * REMEMBERED)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _model_ids(self, piece: str) -> bytes:
        named = piece.replace(" ", BYTE_NAMES[32]) if piece.isascii() else codecs.charmap_decode(piece.encode(), "strict", BYTE_NAMES)[0]
        return array("I", [token.id for token in self._model.tokenize(named)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._model_ids(piece)
            if len(piece) <= LONGEST_REMEMBERED and len(self._pieces) < self._room:
                self._pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if self._break and word.startswith("\n"):
            return self._break + self._ids(word[1:], "", "")
        return self._ids(word, " ", self._before)

    def _ids(self, word: str, space: str, before: str) -> bytes:
        """The ids of a word after ``space``, of which its first piece keeps ``before``."""
        if not self._cut or not PLAIN.fullmatch(word):
            return self._encode(space + word)
        own = word.lower() if self._lower else word
        if own.isalpha():
            return self._piece(before + own)
        if self._special(word):
            return self._encode(space + word)
        letters = own.rstrip(self._marks)
        if letters.isalpha():
            return self._piece(before + letters) + self._piece(own[len(letters):])
        return b"".join(map(self._piece, self._cut(before + own)))

    def __missing__(self, word: str) -> bytes:
        ids = self._word(word)
        if len(word) <= LONGEST_REMEMBERED and len(self) < self._room:
            self[word] = ids
        return ids

    def _line(self, text: str | None) -> str | None:
        """The text's words with a space between them, if its ids are those of its words then.

        For byte-level tokenizers a line break comes first, whose id is not the text's.
        """
        if text and self._break and not self._spaces_together(text):
            return "\n" + text.replace("\n", " \n")
        if text and self._lower and _is_latin(text):
            own = text.lower()
            if not any(name in own for name in self._names):
                return own.replace("\n", " ")
        return None

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        if not text:
            return b""
        if (line := self._line(text)) is not None:
            return b"".join(map(self.__getitem__, line.split(" ")))[len(self._break):]
        if self._break:
            first, *rest = self._word_starts(text)
            rest = [word.removeprefix(" ") for word in rest]
        elif SPACE_AFTER_SPACE.search(text):
            first, *rest = WORD_START.split(text)
            rest = [word[1:] for word in rest]
        else:
            first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as by ``encode``; a word that repeats in texts nearby is looked up once."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._encode_together(held)
                held, size = [], 0
        yield from self._encode_together(held)

    def _encode_together(self, texts: list[str | None]) -> Iterator[bytes]:
        lines = pa.array(map(self._line, texts), pa.large_string())
        words = pc.split_pattern(lines, " ")
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.__getitem__, different), pa.large_binary()).take(coded.indices)
        _, ends, joined = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets] if len(ids) else np.zeros(len(texts) + 1, np.int64)
        for text, in_line, start, end in zip(texts, lines.is_valid().to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield joined[start + len(self._break):end].to_pybytes() if in_line else self.encode(text)


@functools.cache
def encoder(tokenizer_file: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it outlives single tasks."""
    return Encoder(tokenizer_file)
