"""Byte-pair vocabularies read from a tokenizer's JSON definition, and memoised encoding of texts.

Two kinds are understood: byte-level vocabularies that keep white space, and lower-case ones whose
words end in a suffix and whose white space is dropped.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

KEEPS_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
DROPS_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

#: White space on both sides of a space forms one pre-token with it.
SPACES_AROUND = re.compile(r"\s \s")

#: Text that is encoded at once.
ENCODED_BYTES = 2 << 20

#: Pairs of symbols are looked up as left << SHIFT | right.
SHIFT = 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Vocabulary:
    """Symbols, merge ranks, special strings and word splitting of one tokenizer definition."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.drops_spaces = parsed["normalizer"] is not None
        suffix = model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = [self.ids[c] for c in characters]
        self.last = [self.ids[c + suffix] for c in characters]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = self.ids[left + right]
            self.merges.setdefault(self.ids[left] << SHIFT | self.ids[right], (rank, merged))
        self.pattern = regex.compile(DROPS_SPACES if self.drops_spaces else KEEPS_SPACES)
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        byte_of = {c: b for b, c in enumerate(characters)}
        self.strings = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, k in self.ids.items():
            word = token.removesuffix(suffix) if suffix else token
            self.strings[k] = bytes(byte_of[c] for c in word)
        for token, k in self.special.items():
            self.strings[k] = token.encode()

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def pieces(self, text: str) -> list[str | int]:
        """Pre-tokens of a text in order; a special string comes as its id."""
        out: list[str | int] = []
        for part in self.around_special.split(text) if self.has_special(text) else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if self.drops_spaces:
                # One character at a time: a final sigma gets no form of its own.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += self.pattern.findall(part)
        return out

    def symbols(self, data: bytes) -> list[int]:
        """A pre-token's bytes as the ids that merging starts from."""
        return [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]

    def units(self, text: str) -> list[str | tuple[str]]:
        """Parts of a text that can be encoded each on its own and then strung together.

        A plain string stands for itself after one space; a string in a tuple stands for itself.
        Where single spaces part the words, no pre-token reaches from one word into the next.
        """
        if "\0" in text or self.has_special(text):
            return [(text,)]
        if self.drops_spaces:
            return text.replace("\n", " ").split(" ")
        words = text.split(" ")
        if "" in words or SPACES_AROUND.search(text):
            return [(text,)] if text else []
        words[0] = (words[0],)
        return words


class MemoisedEncoder:
    """Encodes texts unit by unit, remembering the ids of each unit up to a fixed number of units.

    encode_pieces takes the bytes of many pre-tokens and returns all their ids in a row and how
    many belong to each.
    """

    def __init__(self, words: Vocabulary, encode_pieces: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_200_000):
        self.words = words
        self.encode_pieces = encode_pieces
        self.limit = limit
        self.memo: dict[str | tuple[str], bytes] = {}

    def learn(self, units: Iterable[str | tuple[str]]) -> dict[str | tuple[str], bytes]:
        """Encode units that are not remembered; remember them unless they are very long."""
        odd = [u for u in units if isinstance(u, tuple) or u[:1].isspace()]
        plain = [u for u in units if not isinstance(u, tuple) and not u[:1].isspace()]
        found = dict(zip(plain, self.encode_words(plain), strict=True))
        pieces = [self.words.pieces(u[0] if isinstance(u, tuple) else " " + u) for u in odd]
        ids, counts = self.encode_pieces([p.encode() for own in pieces for p in own if isinstance(p, str)])
        flat, ends = ids.astype("<u4").tobytes(), iter((np.cumsum(counts) * 4).tolist())
        start = 0
        for unit, own in zip(odd, pieces):
            parts = []
            for piece in own:
                if isinstance(piece, str):
                    end = next(ends)
                    parts.append(flat[start:end])
                    start = end
                else:
                    parts.append(piece.to_bytes(4, "little"))
            found[unit] = b"".join(parts)
        if len(self.memo) + len(found) > self.limit:
            self.memo = {}
        self.memo.update((u, ids) for u, ids in found.items() if len(ids) < 256)
        return found

    def encode_words(self, units: list[str]) -> list[bytes]:
        """Ids of words that each follow one space, all split in one pass over their joined text."""
        mark = " \0 " if self.words.drops_spaces else " "
        pieces = self.words.pieces(mark + mark.join(units)) if units else []
        data = [p.encode() for p in pieces]
        first = [k for k, p in enumerate(pieces) if p[0] == ("\0" if self.words.drops_spaces else " ")]
        ids, counts = self.encode_pieces(data)
        ends = np.append(0, np.cumsum(counts)) * 4
        starts = ends[first] + (4 * counts[first] if self.words.drops_spaces else 0)
        flat = ids.astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(starts.tolist(), [*ends[first[1:]].tolist(), len(flat)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        units: list[str | tuple[str]] = []
        ends = []
        for text in texts:
            units += self.words.units(text or "")
            ends.append(len(units))
        ids = list(map(self.memo.get, units))
        if None in ids:
            missing = [k for k, x in enumerate(ids) if x is None]
            found = self.learn({units[k] for k in missing})
            for k in missing:
                ids[k] = found[units[k]]
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]


class WorkerEncoder:
    """A tokenizer definition that each worker turns into an encoder when it first needs one.

    The encoder belongs to the broadcast value, so the worker drops it, and all that it remembers,
    once it runs tasks of other work.
    """

    def __init__(self, kind: Callable[[Vocabulary], MemoisedEncoder], definition: str):
        self.kind = kind
        self.definition = definition

    def __reduce__(self):
        return WorkerEncoder, (self.kind, self.definition)

    @cached_property
    def encoder(self) -> MemoisedEncoder:
        return self.kind(Vocabulary(self.definition))


def broadcast_encoder(spark: SparkSession, kind: Callable[[Vocabulary], MemoisedEncoder], path: str) -> Broadcast:
    """The tokenizer definition at path, for tasks to encode with."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WorkerEncoder(kind, file.read()))
