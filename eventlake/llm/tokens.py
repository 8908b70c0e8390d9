"""Token ids of whole texts, with each distinct piece of text encoded once.

Both kinds of vocabulary handled here never let a token cross from one
white-space-delimited piece into the next, so the ids of a text are the ids of
its pieces in order. A task remembers the ids of the pieces it has seen; a
piece it has not seen is split and merged by the ``tokenizers`` library's own
model. The result equals encoding the whole text with the library, special
strings inside the text included.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

from .common import held_by_worker

# How byte-level vocabularies that carry no pattern of their own split text.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
# Unicode white space; Python's own class also holds the separators 1C to 1F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def lower_each(text: str) -> str:
    """Lower case of each character by itself, without regard to its neighbours."""
    return text.replace("Σ", "σ").lower()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens.

    ``remember`` bounds the pieces kept in memory; passing it only costs time.
    """

    def __init__(self, path: str, remember: int = 450_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"])
                                   or r"(?!)")
        # A vocabulary with a normalizer here drops white space and lower-cases.
        self.drops_space = spec["normalizer"] is not None
        pattern = BYTE_LEVEL_PATTERN
        for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", []):
            pattern = step.get("pattern", {}).get("Regex", pattern)
        self.split = regex.compile(pattern).findall
        self.characters = byte_characters()
        self.remember = remember
        self.known = Remembered(self.encode_piece)

    def encode_piece(self, piece: str | bytes) -> bytes:
        text = piece.decode() if isinstance(piece, bytes) else piece
        if self.specials.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            if self.drops_space:
                text = lower_each(unicodedata.normalize("NFC", text))
            # Both kinds of vocabulary keep a run of letters, with a space before it, in one part.
            parts = [text] if text.removeprefix(" ").isalpha() else self.split(text)
            ids = [token.id for part in parts for token in self.model.tokenize(
                part.encode().decode("latin-1").translate(self.characters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if len(self.known) > self.remember:  # frequent pieces came first, so those stay
            for piece in list(self.known)[self.remember // 2:]:
                del self.known[piece]
        pieces = text.encode().split() if self.drops_space else SPACED_PIECES.findall(text)
        return b"".join(map(self.known.__getitem__, pieces))


class Remembered(dict):
    """A dict that computes an absent key's value and keeps it."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


@held_by_worker
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, which later tasks use again."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
