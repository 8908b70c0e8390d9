"""Token counts of whole texts by a finite-state transducer, without making tokens.

The vocabulary's merge rules are compiled into a deterministic transducer over
bytes. Each transition carries by how many tokens the count changes, taking
the piece read so far as complete, so the count of a text is the sum over its
bytes. A state knows, for each place where a vocabulary entry may still be
under way, the token before that place and its count; from these follows the
one valid last token for the next byte. States and transitions are made when a
text first needs them.

Texts run in parallel as chunks of equal size. A chunk maps the state it is
entered in to the state it is left in, and since every new piece of text starts
afresh, that map is constant for nearly all chunks. All chunks first run from
the start state; their maps are then composed in order, and only the head of a
chunk that is entered in another state runs again.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from .common import held_by_worker, map_rows
from .tokens import SPACE, byte_characters, lower_each

CHUNK = 128
STATES = 250_000  # the table starts anew beyond this; counts don't depend on it
FINAL = 0xE000  # private characters stand for bytes that end a piece
END_OF_WORD = "</w>"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, BLANK = range(4)


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    blank = re.compile(f"[{SPACE}]")
    table[[c for c in range(0x3001) if blank.match(chr(c))]] = BLANK
    return table


class TokenCounter:
    """Counts tokens as the vocabulary file's tokenizer does, without added special tokens.

    For lower-casing byte-pair vocabularies whose pieces end in ``</w>``.
    """

    def __init__(self, path: str, states: int = STATES):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"].get("end_of_word_suffix") != END_OF_WORD:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"])
                                   or r"(?!)")
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = {self.marked(t): i for t, i in spec["model"]["vocab"].items()
                      if t not in special}
        self.merge = BPE(vocabulary, [tuple(map(self.marked, pair))
                                      for pair in spec["model"]["merges"]]).tokenize
        # A trie of all entries that the merge rules can produce; "" holds an entry's own text.
        self.root: dict = {}
        for token in vocabulary:
            if len(token) == 1 or len(self.merge(token)) == 1:
                node = self.root
                for character in token:
                    node = node.setdefault(character, {})
                node[""] = token
        shown = byte_characters()
        self.inner = [shown[b] for b in range(256)]
        self.last = [self.marked(shown[b] + END_OF_WORD) for b in range(256)]
        self.classes = character_classes()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.limit = states
        self.clear()

    @staticmethod
    def marked(token: str) -> str:
        """``token`` with its word end carried by its last character."""
        if token.endswith(END_OF_WORD) and token != END_OF_WORD:
            body = token[:-len(END_OF_WORD)]
            return body[:-1] + chr(FINAL + ord(body[-1]))
        return token

    def clear(self) -> None:
        # A state: where an entry may be under way (its trie node, the token before it, the
        # count there), and the count if the piece ends here; both relative to the count so far.
        start = (((id(self.root), "", 0),), 0)
        self.nodes = {id(self.root): self.root}
        self.numbers = {start: 0}
        self.states = [start]
        # Packed transitions: the next state times 32 plus the change of the count plus 16.
        # Bytes get a column when they first occur.
        self.column = np.full(256, -1, np.int32)
        self.bytes: list[int] = []
        self.table = np.full((1024, 64), -1, np.int32)

    def fits(self, before: str, token: str) -> bool:
        """Whether the merge rules leave ``token`` whole right after ``before``."""
        if not before:
            return True
        known = self.pairs.get((before, token))
        if known is None:
            parts = self.merge(before + token)
            known = self.pairs[before, token] = len(parts) == 2 and parts[0].value == before
        return known

    def extend(self, state: tuple, character: str) -> tuple[str, int]:
        """The last token once ``character`` is read, and the count with it."""
        for node, before, count in state:
            child = self.nodes[node].get(character)
            if child is not None and "" in child and self.fits(before, child[""]):
                return child[""], count + 1
        raise ValueError(f"no token ends in {character!r}")

    def add_transition(self, number: int, column: int) -> None:
        state, ended = self.states[number]
        byte = self.bytes[column]
        character = self.inner[byte]
        token, count = self.extend(state, character)
        _, complete = self.extend(state, self.last[byte])
        ahead = []
        for node, before, at in state:
            child = self.nodes[node].get(character)
            if child is not None:
                self.nodes[id(child)] = child
                ahead.append((id(child), before, at - count))
        ahead.append((id(self.root), token, 0))
        target = (tuple(ahead), complete - count)
        found = self.numbers.setdefault(target, len(self.states))
        if found == len(self.states):
            self.states.append(target)
            if found == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[number, column] = found * 32 + complete - ended + 16

    def add_columns(self, found: np.ndarray) -> None:
        for byte in found[self.column[found] < 0].tolist():
            self.column[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.full((len(self.table), 64), -1, np.int32)],
                                        axis=1)
            self.add_columns(found)

    def step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and count changes for many chunks at once."""
        width = self.table.shape[1]
        at = state * width + column
        moved = self.table.ravel()[at]
        if moved.size and moved.min() < 0:
            for pair in np.unique(at[moved < 0]).tolist():
                self.add_transition(*divmod(pair, width))
            moved = self.table.ravel()[at]
        return moved >> 5, (moved & 31) - 16

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        special = [0] * len(texts)
        clean = []
        for n, text in enumerate(texts):
            if "<" in text:
                text, special[n] = self.specials.subn(" ", text)
            clean.append(lower_each(unicodedata.normalize("NFC", text)))
        line = " ".join([*clean, ""])
        data, fresh, blank = self.pieces(line)
        if len(self.states) > self.limit:
            self.clear()
        changes = self.run(data, fresh, blank)
        sizes = np.array([len(text.encode()) + 1 for text in clean])
        ends = np.cumsum(sizes)
        totals = np.concatenate([[0], np.cumsum(changes, dtype=np.int64)])
        return (totals[ends] - totals[ends - sizes] + special).tolist()

    def pieces(self, line: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The line's bytes, where a new piece starts, and which bytes are white space."""
        points = np.frombuffer(line.encode("utf-32-le"), "<u4")
        kind = self.classes[points]
        fresh = np.ones(len(points), bool)
        fresh[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        quotes = np.flatnonzero(points == ord("'"))
        quotes = quotes[(quotes == 0) | (kind[quotes - 1] != OTHER)]
        for at in quotes.tolist():
            for ending in CONTRACTIONS:
                if line.startswith(ending, at + 1):
                    fresh[at + 1] = False
                    if at + 1 + len(ending) < len(fresh):
                        fresh[at + 1 + len(ending)] = True
                    break
        data = np.frombuffer(line.encode(), np.uint8)
        if len(data) == len(points):
            return data, fresh, kind == BLANK
        lead = (data & 0xC0) != 0x80
        starts = np.zeros(len(data), bool)
        starts[lead] = fresh
        return data, starts, (kind == BLANK)[np.cumsum(lead) - 1]

    def run(self, data: np.ndarray, fresh: np.ndarray, blank: np.ndarray) -> np.ndarray:
        """How much each byte changes the count."""
        rows = -(-len(data) // CHUNK)

        def columns(values: np.ndarray, fill) -> np.ndarray:
            padded = np.full(rows * CHUNK, fill, values.dtype)
            padded[:len(values)] = values
            return np.ascontiguousarray(padded.reshape(rows, CHUNK).T)

        self.add_columns(np.unique(np.append(data, np.uint8(32))))
        byte = self.column[columns(data, 32)]
        new, skip = columns(fresh, True), columns(blank, True)
        changes = np.zeros((CHUNK, rows), np.int8)
        state = np.zeros(rows, np.int32)
        for at in range(CHUNK):
            state[new[at]] = 0
            state, change = self.step(state, byte[at])
            change[skip[at]] = 0
            changes[at] = change
        # Compose the chunks' maps: hand each left state on, and run again only what it alters.
        entered, left = np.zeros(rows, np.int32), state
        while True:
            given = np.concatenate([[0], left[:-1]]).astype(np.int32)
            chunk = np.flatnonzero((given != entered) & ~new[0])
            entered = given
            if not len(chunk):
                return changes.T.ravel()[:len(data)]
            state = given[chunk]
            for at in range(CHUNK):
                going = ~new[at][chunk]
                chunk, state = chunk[going], state[going]
                if not len(chunk):
                    break
                state, change = self.step(state, byte[at][chunk])
                changes[at][chunk] = change
            left[chunk] = state


@held_by_worker
def token_counter(path: str) -> TokenCounter:
    """The transducer of this worker process, which later tasks extend."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    Counts equal those of the ``tokenizers`` library without added special
    tokens. A null text counts as empty; repeated rows are counted one by one;
    an empty table gives an empty result; other columns are not read.
    """
    def make():
        counter = token_counter(vocabulary)

        def run(batch):
            doc_ids, sizes, counts = batch.column(0), [], []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            start = size = 0
            for n, text in enumerate(texts):  # a few MB at a time
                sizes.append(len(text.encode()))
                size += sizes[-1]
                if size > 4_000_000 or n == len(texts) - 1:
                    counts += counter.count(texts[start:n + 1])
                    start, size = n + 1, 0
            return [doc_ids, sizes, counts]
        return run

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, n_bytes long, n_tokens long", make)
