"""Finding benchmark passages in documents with Aho-Corasick automata.

Questions and answers are normalised to lower-case words and cut into windows
of consecutive words, which go into one automaton. A document's words run
through it once, which finds every window at every place, and word numbers lead
from there back to the original text. A benchmark too large for one automaton
is cut into slices, and each document meets all of them.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from itertools import repeat
from math import isqrt
from tempfile import TemporaryFile

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ARROW, LOWER_BYTES, held_by_worker

WINDOW = 10
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_BYTES)
SLICE_WORDS = 300_000  # benchmark words that one automaton holds, in about 300 MB

HITS = ("doc_id long, n_words long, n_hit long, item_ids array<string>, "
        "spans array<struct<start:bigint,end:bigint>>")


def words(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


def slices(items: Iterator[tuple[str, str]], window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items' ids and words, in lists of at most ``SLICE_WORDS`` words.

    A longer item is cut into parts that overlap, so that each of its windows
    lies in one of them.
    """
    held, size = [], 0
    most = max(SLICE_WORDS, window)
    for name, text in items:
        item = words(text)
        for at in range(0, max(1, len(item) - window + 1), most - window + 1):
            part = item[at:at + most]
            if held and size + len(part) > most:
                yield held
                held, size = [], 0
            if part:
                held.append((name, part))
                size += len(part)
    if held:
        yield held


class Machine:
    """The automaton over all windows of a slice.

    Each of its words is two characters, a first and a second one, so that few
    branches leave a node and a window is only found where a word begins.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        known = dict.fromkeys(word for _, item in items for word in item)
        base = isqrt(len(known)) + 1
        self.letters = {word: chr(1 + n // base) + chr(1 + base + n % base) for n, word in enumerate(known)}
        found: dict[str, set[str]] = {}
        for name, item in items:
            line = "".join([self.letters[word] for word in item])
            for at in range(0, max(1, len(line) - 2 * window + 1), 2):
                found.setdefault(line[at:at + 2 * window], set()).add(name)
        self.automaton = ahocorasick.Automaton()
        while found:
            key, names = found.popitem()
            self.automaton.add_word(key, (len(key) // 2, tuple(names)))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[set[tuple[int, int]], set[str]]:
        """Word ranges of the windows in a text, and the items that hold them."""
        line = "".join(map(self.letters.get, words(text), repeat("\0\0")))
        ranges, items = set(), set()
        for end, (length, names) in self.automaton.iter(line):
            last = (end + 1) // 2
            ranges.add((last - length, last))
            items.update(names)
        return ranges, items


@held_by_worker
def machine(packed: bytes, window: int) -> Machine:
    """The automaton of a packed slice, which a worker keeps for its next task."""
    return Machine(pickle.loads(zlib.decompress(packed)), window)


def benchmark_slices(benchmark: DataFrame, window: int) -> list[Broadcast]:
    """The benchmark's slices, packed. The driver holds one of them at a time as text."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter(
        "text is not null")
    items = ((row["item"] or "", row["text"]) for row in rows.toLocalIterator())
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(zlib.compress(pickle.dumps(held), 1)) for held in slices(items, window)]


def search(batches: Iterator[pa.RecordBatch], parts: list[Broadcast],
           window: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[set, set]]]]:
    """Each batch with the word ranges and items found in its rows' ``text``.

    With several slices the batches wait in a temporary file, so that a task
    builds each automaton once and holds one at a time.
    """
    if len(parts) < 2:
        for batch in batches:
            yield batch, [machine(parts[0].value, window).find(text.as_py()) if parts else (set(), set())
                          for text in batch.column("text")]
        return
    first = next(batches, None)
    if first is None:
        return
    with TemporaryFile() as file:
        with pa.ipc.new_stream(file, first.schema) as waiting:
            waiting.write_batch(first)
            for batch in batches:
                waiting.write_batch(batch)

        def again() -> Iterator[pa.RecordBatch]:
            file.seek(0)
            yield from pa.ipc.open_stream(file)

        hits: dict[tuple[int, int], tuple[set, set]] = {}
        for part in parts:
            for n, batch in enumerate(again()):
                for row, text in enumerate(batch.column("text")):
                    ranges, items = machine(part.value, window).find(text.as_py())
                    if ranges:
                        known = hits.setdefault((n, row), (set(), set()))
                        known[0].update(ranges)
                        known[1].update(items)
        for n, batch in enumerate(again()):
            yield batch, [hits.get((n, row), (set(), set())) for row in range(batch.num_rows)]


def describe(text: str | None, ranges: set[tuple[int, int]]) -> tuple[int, int, list[dict]]:
    """Number of words, of words in any of the ranges, and the character spans of these."""
    size = len(words(text))
    if not ranges:
        return size, 0, []
    steps = np.zeros(size + 1, np.int64)
    starts, ends = np.array(list(ranges)).T
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    hit = np.cumsum(steps)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).tolist()
    places = [(m.start(), m.end()) for m in WORD.finditer(text)]
    return size, int(hit.sum()), [{"start": places[a][0], "end": places[b - 1][1]}
                                  for a, b in zip(edges[::2], edges[1::2])]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``doc_id, n_words, n_hit, item_ids, spans`` for each row of
    ``docs``: its words, how many lie inside a window of a benchmark text, the
    items these windows come from (sorted) and the character ranges hit. An
    item shorter than a window is one window; an item or document without
    words, or null, has none. Repeated rows are answered one by one, an empty
    table on either side gives no hits, and other columns are not read.
    """
    parts = benchmark_slices(benchmark, window)

    def run(batches):
        for batch, found in search(batches, parts, window):
            told = [describe(text.as_py(), ranges) for text, (ranges, _) in zip(batch.column("text"), found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in (
                    ([n for n, _, _ in told], ARROW["bigint"]), ([n for _, n, _ in told], ARROW["bigint"]),
                    ([sorted(items) for _, items in found], ARROW["array<string>"]),
                    ([spans for _, _, spans in told], ARROW["array<struct<start:bigint,end:bigint>>"])))],
                names=["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, HITS)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows of ``docs`` without any window of a benchmark text, decided where they are read.

    Null and empty texts stay, repeated rows are judged one by one; columns stay as they are,
    whatever their names, and an empty table on either side drops nothing.
    """
    parts = benchmark_slices(benchmark, window)

    def run(batches):
        for batch, found in search(batches, parts, window):
            yield batch.filter(pa.array([not ranges for ranges, _ in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
