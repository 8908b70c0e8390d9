"""Near-duplicate groups from bottom-k sketches, confirmed on full shingle sets.

1. One hash function turns a document into a set of word shingles; its ``k``
   smallest hashes are its sketch. Documents with equal sets form a class and
   go on as one.
2. Two sets as similar as asked share at least ``least_shared`` sketch values
   (but for about one pair in a million). So they also share one of the rarest
   values of each sketch, and only those are put into inverted lists: passages
   that very many documents hold drop out.
3. Inside a list, sketches are compared in blocks; what they share bounds the
   estimate from the sketch of the union. Candidates form clusters.
4. Inside a cluster, full sets are compared in blocks, with exact similarity.

Lists and clusters of any size are cut into blocks. First every block meets the
group's first one, which joins nearly all of a group of near copies; then only documents that are
still apart meet the rest. So the work grows with a group's size, not with its square,
and yet no two documents in different parts stay uncompared. Blocks return no pairs, only a tree over the
documents found connected, so results stay as small as the input.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.stage import materialize
from .common import LOWER_BYTES, held_by_worker, map_rows, stored
from .tokens import Remembered

SKETCH = 32
BLOCK = 512  # documents of a block
BLOCK_SHINGLES = 1_000_000
MISSED = 1e-6
REMEMBER = 500_000
TOGETHER = 500_000  # links that one task follows in memory


class Shingler:
    """Sorted 64-bit hashes of a text's distinct word shingles."""

    def __init__(self, words: int):
        self.words = words
        self.known = Remembered(xxhash.xxh3_64_digest)

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > REMEMBER:
            self.known.clear()
        parts = (text or "").encode().translate(LOWER_BYTES).split()
        hashes = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u8")
        size = min(self.words, len(hashes)) or 1
        mixed = np.full(max(0, len(hashes) - size + 1), size, "<u8")
        for at in range(size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + len(mixed)]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


@held_by_worker
def shingler(words: int) -> Shingler:
    """The shingler of this worker process, which later tasks use again."""
    return Shingler(words)


def least_shared(size: int, percent: int, k: int = SKETCH) -> int:
    """Sketch values that a set with ``size`` of them shares with any set this similar."""
    share = percent / 100
    if size < k:  # the sketch is the whole set; the other one may have lost its largest values
        return max(1, min(ceil(share * size - 1e-9), int(k * (2 * share - 1) / share)))
    missed, least = 0.0, 0
    while True:
        missed += comb(k, least) * share ** least * (1 - share) ** (k - least)
        if missed > MISSED:
            return max(1, least)
        least += 1


def connected(near: np.ndarray) -> Iterator[np.ndarray]:
    """The members of each connected part, of two or more, of a symmetric 0/1 matrix."""
    open_rows = np.ones(len(near), bool)
    for first in range(len(near)):
        if open_rows[first]:
            part = np.zeros(len(near), bool)
            edge = np.array([first])
            while len(edge):
                part[edge] = True
                edge = np.flatnonzero(near[edge].any(0) & ~part)
            open_rows &= ~part
            if part.sum() > 1:
                yield np.flatnonzero(part)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # a value of one set alone needs no column
    common = times[column] > 1
    owners, column = owners[common], number[column[common]]
    found = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[owners[low:high], column[low:high] - start] = 1
        found += part @ part.T
    return found


def grouped_links(rows: DataFrame, keys: list[str],
                  near: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Links ``a, b`` that connect what ``near`` finds similar among rows of equal ``keys``.

    ``rows`` hold ``keys`` (numbers), ``rep`` and ``values`` (64-bit hashes as bytes).
    """
    def run(batches):
        held: list = []
        current = None

        def links() -> pa.RecordBatch:
            first, other = [], []
            # In order of ids, so that blocks with the same documents give the same links.
            members = dict(sorted(held))
            if len(members) > 1:
                ids = list(members)
                for part in connected(near([np.frombuffer(v, "<u8") for v in members.values()])):
                    first += [ids[part[0]]] * (len(part) - 1)
                    other += [ids[n] for n in part[1:]]
            return first, other

        for batch in batches:
            out: list[list] = [[], []]
            columns = [batch.column(n) for n in range(len(keys))]
            changes = np.zeros(batch.num_rows, bool)
            for column in columns:
                value = column.to_numpy(zero_copy_only=False)
                changes[1:] |= value[1:] != value[:-1]
            starts = [0, *np.flatnonzero(changes).tolist(), batch.num_rows]
            reps, values = batch.column(len(keys)).to_pylist(), batch.column(len(keys) + 1).to_pylist()
            for low, high in zip(starts, starts[1:]):
                if low == high:
                    continue
                key = tuple(column[low].as_py() for column in columns)
                if key != current:
                    for column, found in zip(out, links()):
                        column += found
                    held, current = [], key
                held += zip(reps[low:high], values[low:high])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in links()], names=["a", "b"])

    return (rows.select(*keys, "rep", "values").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long"))


def pairs_of(first: Column, others: Column, low: str = "low", high: str = "high") -> Column:
    """The block ``first`` paired with each of ``others``, smaller one first."""
    return F.transform(others, lambda other: F.struct(
        F.least(first, other).alias(low), F.greatest(first, other).alias(high)))


def numbers(start: Column | int, stop: Column) -> Column:
    """Whole numbers from ``start`` up to ``stop``, without it."""
    start = F.lit(start).cast("int") if isinstance(start, int) else start
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<int>"))


def with_first_block(groups: DataFrame) -> DataFrame:
    """Rows of ``groups`` in the pairs of their own block with the group's first one."""
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    return groups.withColumn("_own", own).withColumn("_pair", F.explode(F.when(
        F.col("_own") == 0, pairs_of(F.col("_own"), numbers(0, F.col("blocks")))).otherwise(
        pairs_of(F.col("_own"), F.array(F.lit(0)))))).select("group", "rep", "_pair.*")


def still_apart(groups: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``groups`` in the pairs of blocks that may still join different parts.

    ``found`` holds the part (``group_id``) of each document joined so far. A group's largest
    part is not compared with itself again; every other document meets the whole group.
    """
    part = F.coalesce("group_id", "rep")
    rows = materialize(groups.filter("blocks > 2").join(found, "rep", "left").select(
        "group", "rep", "blocks", part.alias("part")))
    largest = rows.groupBy("group", "part").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks")).groupBy(
        "group").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.max("n").alias("inner"),
                     F.sum("n").alias("all"), F.max("blocks").alias("blocks"))
    # As many documents to a block as before: first the blocks of the largest part, then the others.
    inner = F.ceil(F.col("blocks") * F.col("inner") / F.col("all")).cast("int")
    outer = F.ceil(F.col("blocks") * (F.col("all") - F.col("inner")) / F.col("all")).cast("int")
    sizes = largest.filter("inner < all").select("group", "largest", inner.alias("inner"), (
        inner + outer).alias("end"))
    placed = rows.drop("blocks").join(sizes, "group")
    hashed, inside = F.xxhash64("rep"), F.col("part") == F.col("largest")
    own = F.when(inside, F.pmod(hashed, F.col("inner"))).otherwise(
        F.col("inner") + F.pmod(hashed, F.col("end") - F.col("inner"))).cast("int")
    return placed.withColumn("_own", own).withColumn("_pair", F.explode(pairs_of(F.col("_own"), numbers(
        F.when(inside, F.col("inner")).otherwise(0).cast("int"), F.col("end"))))).select(
        "group", "rep", "_pair.*")


def connected_parts(groups: DataFrame, values: Callable[[DataFrame], DataFrame],
                    near: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """``rep, group_id`` of all documents that ``near`` connects with others of their groups.

    ``groups`` hold ``group``, ``rep`` and the number of ``blocks`` of the group; ``values`` adds the
    hashes that ``near`` compares to rows with a ``rep``.
    """
    keys = ["group", "low", "high"]
    groups = materialize(groups)
    stars = stored(contracted(grouped_links(values(with_first_block(groups)), keys, near)), "stars")
    found = parts(stars)
    if groups.filter("blocks > 2").isEmpty():
        return found
    more = grouped_links(values(still_apart(groups, found)), keys, near)
    return parts(stored(contracted(stars.select("a", "b").union(more)), "stars"))


def smallest_linked(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """For each number in ``pairs``, the smallest one that they connect it with."""
    above: dict[int, int] = {}

    def top(n: int) -> int:
        while (up := above.setdefault(n, n)) != n:
            above[n] = n = above[up]
        return n

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        above[high] = low
    return {n: top(n) for n in above}


def contracted(links: DataFrame) -> DataFrame:
    """``a, b, own``: links that connect the same documents as ``links`` do, mostly in stars.

    A link's ``a`` is smaller than its ``b``, here and in ``links``.
    Each document that was the ``b`` of a link has exactly one row with ``own``. The other
    rows connect documents that were only the ``a`` of the links read together.
    """
    def run(batches):
        first, other = [], []

        def stars(count: int) -> pa.RecordBatch:
            own = set(other[:count])
            found = [(a, b, b in own) for b, a in smallest_linked(zip(first[:count], other)).items() if a != b]
            del first[:count], other[:count]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in found], kind) for n, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.bool_()))], names=["a", "b", "own"])

        for batch in batches:
            first += batch.column(0).to_pylist()
            other += batch.column(1).to_pylist()
            if len(other) > TOGETHER:  # all links of the last document must stay together
                yield stars(bisect_left(other, other[-1]))
        yield stars(len(other))

    return links.repartition("b").sortWithinPartitions("b").mapInArrow(run, "a long, b long, own boolean")


def parts(stars: DataFrame) -> DataFrame:
    """``rep, group_id`` of every document in ``stars``: the smallest one it is connected with.

    Most documents hang on one other that nothing else connects further, so only the few links
    between those others have to be followed.
    """
    tops = stars.select("a").distinct()
    inner = stars.filter("own").join(tops.withColumnRenamed("a", "b"), "b", "left_semi").select("a", "b")
    further = materialize(inner.union(stars.filter("not own").select("a", "b")).distinct())
    if further.count() <= TOGETHER:
        def run(batches):
            pairs = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns)))
            found = smallest_linked(pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.int64()) for c in (found.keys(), found.values())], names=["a", "group_id"])

        joined = further.coalesce(1).mapInArrow(run, "a long, group_id long")
    else:
        ends = further.select(F.col("a").alias("rep"), F.col("a").alias("key")).union(
            further.select(F.col("b").alias("rep"), F.col("a").alias("key")))
        joined = connected_components(ends.select("rep").distinct(), ends, "rep", "key").withColumnRenamed("rep", "a")
    members = stars.filter("own").select("a", F.col("b").alias("rep")).union(tops.select("a", F.col("a").alias("rep")))
    return members.join(joined, "a", "left").select("rep", F.coalesce("group_id", "a").alias("group_id")).union(
        joined.select("a", "group_id")).groupBy("rep").agg(F.min("group_id").alias("group_id"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked whose sets of ``words``-word shingles (A-Z
    lower-cased; of fewer words, all of them as one) have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the smallest id
    that links lead to; the document that has it is kept. Null, empty and blank
    texts have no shingles and are linked with nothing. A row without an id
    joins no group and is kept, with a null ``component_id``. Rows that repeat
    an id and a text are one document, kept or not together. An empty table
    gives an empty result.
    """
    def make():
        shingles = shingler(words)

        def run(batch):
            sets = [shingles(text.as_py()) for text in batch.column(1)]
            return [batch.column(0), [len(s) for s in sets],
                    [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    [s[:SKETCH].view(np.int64).tolist() for s in sets],
                    [s[:SKETCH].tobytes() for s in sets]]
        return run

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(map_rows(texts, "doc_id long, n_shingles long, same binary, "
                                      "sketch array<bigint>, values binary", make), "sketches")
    linkable = sketches.filter("doc_id is not null and n_shingles > 0")
    classes = stored(linkable.groupBy("same").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("values").alias("values")), "classes")

    # The rarest values of each sketch, as many as two similar ones can't both do without.
    needed = F.array(*[F.lit(least_shared(n, percent)) for n in range(1, SKETCH + 1)])
    values = classes.select("rep", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    mine = Window.partitionBy("rep")
    rare = (values.join(common, "value")
            .withColumn("rank", F.row_number().over(mine.orderBy("times", "value")))
            .withColumn("alone", F.col("size") - F.count("*").over(mine))
            .filter(F.col("alone") + F.col("rank") <= F.col("size") - needed[F.col("size") - 1] + 1)
            .select("rep", "value"))
    rare = materialize(rare)
    lists = rare.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    listed = rare.join(lists, "value").select(
        F.col("value").alias("group"), "rep", F.ceil(F.col("times") / BLOCK).cast("int").alias("blocks"))

    def alike(sets: list[np.ndarray]) -> np.ndarray:
        least = np.array([least_shared(n, percent) for n in range(1, SKETCH + 1)])
        least = least[[len(s) - 1 for s in sets]]
        return shared_counts(sets) >= np.minimum(least[:, None], least)

    clusters = materialize(connected_parts(
        listed, lambda rows: rows.join(classes.select("rep", "values"), "rep"), alike))

    # Full sets of clustered documents, compared exactly.
    def shingle_sets():
        shingles = shingler(words)
        return lambda batch: [batch.column(0), [shingles(text.as_py()).tobytes() for text in batch.column(1)]]

    def full_sets(rows: DataFrame) -> DataFrame:
        wanted = rows.select(F.col("rep").alias("doc_id")).distinct()
        return rows.join(map_rows(texts.join(wanted, "doc_id"), "rep long, values binary", shingle_sets), "rep")

    weights = clusters.join(classes.select("rep", "n_shingles"), "rep").groupBy("group_id").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    clustered = clusters.join(weights, "group_id").select(F.col("group_id").alias("group"), "rep", "blocks")

    def similar(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets).astype(np.int64)
        return 100 * shared >= percent * (sizes[:, None] + sizes - shared)

    groups = connected_parts(clustered, full_sets, similar)
    found = classes.select("same", "rep").join(groups, "rep", "left").select(
        "same", F.coalesce("group_id", "rep").alias("_component"))
    result = linkable.join(found, "same").select("doc_id", "n_shingles", F.col("_component").alias("component_id"))
    alone = sketches.filter("doc_id is null or n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return result.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Ids must tell different texts apart. Null and empty texts and rows without an id stay, so do
    repeated rows of a document that stays. Columns keep their names, and an empty table stays empty.
    """
    gone = near_duplicates(docs, words, percent).filter("not kept").select(
        F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
