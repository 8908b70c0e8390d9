"""Log probabilities of whole texts by an attention model, beside a word-count baseline.

The corpus is read twice: once to count its words, once to look up frequent
words and turn texts into subword ids, which are stored. Counts of the other
words are joined in. The network starts from a bounded sample of documents; then
every task trains it further on all of its own training documents, and the mean
of the results is used. Which ids form a class, and how they divide it, is
counted over all training documents.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .attention import (BATCH, BESIDE, CLASSES, CONTEXT, Network, group_ids, neighbour_columns, neighbours,
                        windows)
from .common import LOWER_BYTES, held_by_worker, map_rows, stored
from .tokens import text_encoder

FREQUENT = 300_000  # words whose counts every task holds, 5 MB
START_DOCUMENTS = 2000  # about; all, if there are fewer
START_STEPS = 1200
MIXED = 64 * BATCH  # windows that a task holds, to train on them in mixed order
IDS = 65_536
END_ID = 49_407
END_WORD = b"\n"  # no word holds white space
END_HASH = xxhash.xxh3_64_digest(END_WORD)
REMEMBER = 700_000
MARKS = b".,;:!?"  # always apart from the letters before them


class Words(dict):
    """Subword ids of lower-cased words, each worked out once, whatever marks stand behind it."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self.encoder = text_encoder(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if not letters.isalpha():
            ids = self.encoder.encode_piece(word)
        elif letters != word:
            ids = self[letters] + self[word[len(letters):]]
        else:  # letters from a to z stand for themselves in the vocabulary and are never split
            found = [token.id for token in self.encoder.model.tokenize(word.decode())]
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hashes of a text's words and its end, and the ids of both."""
        if len(self) > REMEMBER:  # frequent words came first, so those stay
            for word in list(self)[REMEMBER // 2:]:
                del self[word]
        words = (text or "").encode().translate(LOWER_BYTES).split()
        hashes = b"".join(map(xxhash.xxh3_64_digest, words)) + END_HASH
        ids = b"".join(map(self.__getitem__, words)) + END_ID.to_bytes(4, "little")
        return np.frombuffer(hashes, "<i8"), np.frombuffer(ids, "<u4")


@held_by_worker
def word_reader(vocabulary: str) -> Words:
    """The words that this worker process has read, which later tasks use again."""
    return Words(vocabulary)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word (by hash) and the end occur in ``texts``."""
    def run(batches):
        counts: Counter = Counter()

        def send() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, counts)), "<i8")),
                 pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode().translate(LOWER_BYTES).split())
                if len(counts) > REMEMBER:
                    yield send()
                    counts.clear()
            counts[END_WORD] += batch.num_rows
        yield send()

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most :data:`FREQUENT`: all above a count found from a histogram."""
    size = F.floor(16 * F.log2("n"))
    bins = counts.groupBy(size.alias("size")).count().collect()  # at most 16 for each doubling
    held, least = 0, None
    for row in sorted(bins, reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["size"]
    return counts.filter(size >= least) if least is not None else counts.limit(0)


def encode(rows: DataFrame, vocabulary: str, words: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Each row's subword ids, with what the frequent ``words`` add to its word statistics."""
    table = rows.sparkSession.sparkContext.broadcast((words, counts))

    def make():
        read = word_reader(vocabulary).read
        frequent, times = table.value
        logs = np.log10(times + 1.0)

        def run(batch):
            columns: list[list] = [[], [], [], [], []]
            for text in batch.column(3).to_pylist():
                found, ids = read(text)
                at = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
                known = frequent[at] == found if len(frequent) else np.zeros(len(found), bool)
                for column, value in zip(columns, (
                        len(found), int(known.sum()), float(logs[at[known]].sum()), found[~known],
                        ids.astype("<u2").tobytes())):
                    column.append(value)
            return [*(batch.column(n) for n in range(3)), *columns]
        return run

    return map_rows(rows, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
                          "log_sum double, rare array<bigint>, ids binary", make)


def as_ids(column) -> list[np.ndarray]:
    return [np.frombuffer(value, "<u2").astype(np.int64) for value in column.to_pylist()]


def count_places(rows: DataFrame, places, size: int) -> np.ndarray:
    """How often ``places(ids)`` names each of ``size`` places, over the ids of all ``rows``.

    At most ``size`` sums reach the driver, however many rows there are.
    """
    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for ids in as_ids(batch.column(0)):
                np.add.at(total, places(ids), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

    sums = rows.select("ids").mapInArrow(run, "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return counts


def refine(network: Network, documents: Iterable[np.ndarray]) -> int:
    """Train on every window of the ``documents``' classes; returns how many there were."""
    held: list[np.ndarray] = []
    waiting = seen = 0
    for classes in documents:
        held.append(windows(classes, CONTEXT))
        waiting += len(held[-1])
        if waiting >= MIXED:
            network.read(np.concatenate(held), 0.001)
            seen, waiting, held = seen + waiting, 0, []
    if held:
        network.read(np.concatenate(held), 0.001)
    return seen + waiting


def fit(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The network's weights, each id's class and each id's log share of its class."""
    training = encoded.filter("not held_out").select("ids", "row")

    counts = count_places(training, lambda ids: ids, IDS)
    columns = neighbour_columns(counts)
    beside = count_places(training, lambda ids: neighbours(ids, columns), IDS * BESIDE)
    classes = group_ids(beside.reshape(IDS, BESIDE).astype(np.float32), counts)
    # About so many documents, each task picking its own by hash: no task sees those of all others.
    share = START_DOCUMENTS / max(START_DOCUMENTS, training.count())
    picked = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = as_ids(training.filter(picked).toArrow()["ids"])
    sizes = np.bincount(classes, weights=counts + 1, minlength=CLASSES)
    network = Network(shares=sizes / sizes.sum())
    if sample:
        network.fit(np.concatenate([windows(classes[ids], CONTEXT) for ids in sample]), START_STEPS, 0.01)
    start = network.flat()

    def further(batches):
        own = Network(start)
        seen = refine(own, (classes[ids] for batch in batches for ids in as_ids(batch.column(0))))
        if seen:
            values = own.flat().astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values) + 1)), pa.array(np.append(values, seen))],
                names=["place", "value"])

    means = training.mapInArrow(further, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow()
    weights = start
    if len(means):
        values = np.zeros(len(start) + 1)
        values[means["place"].to_numpy()] = means["value"].to_numpy()
        weights = (values[:-1] / values[-1]).astype(np.float32)
    return weights, classes, np.log(counts + 1) - np.log(sizes[classes])


def score_texts(docs: DataFrame, held_out, vocabulary: str) -> DataFrame:
    """Score every text, learning only from rows where the condition ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Tokens are white-space-delimited words, A-Z lower-cased, and one
    end; ``base_score`` is their log10 probability from add-one counts, ``score``
    the network's log10 probability of the text's subword ids and end. A null
    text counts as empty, repeated rows are scored one by one, and an empty
    table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       held_out.alias("held_out"), "text")
    counts = stored(word_counts(rows.filter(~F.col("held_out"))), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = frequent_words(counts).toArrow().sort_by("word")
    encoded = stored(encode(rows, vocabulary, frequent["word"].to_numpy(), frequent["n"].to_numpy()),
                     "encoded")
    # Other words are spread evenly: none occurs more than 1 / FREQUENT of the time.
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    model = docs.sparkSession.sparkContext.broadcast(fit(encoded))

    def make():
        weights, classes, shares = model.value
        network = Network(weights)

        def run(batch):
            scores = []
            for documents in np.array_split(np.arange(batch.num_rows), -(-batch.num_rows // 64)):
                texts = as_ids(batch.column(6).take(pa.array(documents)))
                parts = [windows(classes[ids]) for ids in texts]
                found = network.log_probabilities(np.concatenate(parts)).sum(1, dtype=np.float64)
                starts = np.cumsum([0, *map(len, parts)])[:-1]
                scores += [float(total + shares[ids].sum()) / np.log(10) for total, ids in zip(
                    np.add.reduceat(found, starts), texts)]
            return [*(batch.column(n) for n in range(6)), scores]
        return run

    scored = map_rows(encoded.drop("rare"), "row long, doc_id long, held_out boolean, n_tokens long, "
                      "n_known long, log_sum double, score double", make)
    norm = float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(norm))
        .alias("base_score"), "score")
