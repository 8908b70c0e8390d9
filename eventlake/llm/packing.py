"""Packing token sequences into fixed windows with minimum bin slack.

A document longer than a window is cut into full windows and one remainder.
Each window takes the longest remainder left, then a
subset-sum table over the lengths still available (a bit for each reachable
fill) finds the fill closest to the window's end, and walking the table back
gives how many pieces of each length make it. A pattern found once is used for
as many windows as the counts allow. Only ids, positions and lengths are
packed, in groups of bounded size, so no group of rows and no text meets in
one task.

Remainders stay whole as long as windows get full. Where the best fill leaves a gap and
enough is waiting, the longest remainders are cut at a power of two, which fits
with its like.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .tokens import text_encoder

WINDOW = 4096
END_ID = 2
SMALL = 64   # pieces up to this length are not cut, and gaps up to it are left
PIECES = 20_000  # pieces packed together: more would save under one window in some thousands

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PARTS_SCHEMA = f"{PIECE_SCHEMA}, parts_crc32 array<bigint>"


def fullest(counts: dict[int, int], room: int, lengths: list[int] | None = None) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room``.

    ``lengths`` are those of ``counts`` in ascending order, if the caller has them.
    """
    reach, steps = 1, []
    full = (1 << (room + 1)) - 1
    lengths = sorted(counts) if lengths is None else lengths
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    fill, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            fill -= length * take
            chosen[length] += take
    return dict(chosen)


@lru_cache(maxsize=WINDOW)
def cuts(length: int) -> list[tuple[int, int]]:
    """(start, length) of the parts that a piece may be cut into: the greatest power of two
    below its length and the rest, then both parts of that rest, and so on."""
    found, start = [], 0
    while length > SMALL:
        head = 1 << (length - 1).bit_length() - 1
        found += [(start, head), (start + head, length - head)]
        start, length = start + head, length - head
    return found


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """(piece, part, sequence, offset) for all pieces, none longer than ``window``.

    ``part`` is -1 for a whole piece, else a place in its :func:`cuts`. Sequences count from 0.
    """
    # For each length: pieces, or rests of pieces, that can still be cut, and those that can't.
    whole: dict[int, list] = defaultdict(list)
    fixed: dict[int, list] = defaultdict(list)
    for n, length in enumerate(lengths):
        (whole if SMALL < length < window else fixed)[length].append((n, -1))
    counts = Counter(lengths)
    order = sorted(counts)  # the lengths that are left, and those of them that can be cut
    divisible = sorted(whole)
    places = []
    sequence, left = 0, sum(lengths)

    def add(length: int, held: list[int]) -> None:
        at = bisect_left(held, length)
        if held[at:at + 1] != [length]:
            held.insert(at, length)

    while order:
        first = order[-1]
        counts[first] -= 1
        pattern = fullest(counts, window - first, order)
        counts[first] += 1
        pattern[first] = pattern.get(first, 0) + 1
        fill = sum(length * used for length, used in pattern.items())
        while divisible and not whole.get(divisible[-1]):
            divisible.pop()
        longest = divisible[-1] if divisible else 0
        if window - fill > SMALL and left > window and longest:
            for n, part in whole.pop(longest):
                (_, head), (_, rest) = cuts(lengths[n])[part + 1:part + 3]
                fixed[head].append((n, part + 1))
                (whole if rest > SMALL else fixed)[rest].append((n, part + 2))
                counts[longest] -= 1
                counts[head] += 1
                counts[rest] += 1
                add(head, order)
                add(rest, order)
                if rest > SMALL:
                    add(rest, divisible)
            if not counts[longest]:
                order.remove(longest)
            continue
        for _ in range(min(counts[n] // used for n, used in pattern.items())):
            offset = 0
            for length, used in pattern.items():
                for _ in range(used):
                    places.append((*(fixed[length] or whole[length]).pop(), sequence, offset))
                    offset += length
                counts[length] -= used
            sequence += 1
            left -= fill
        for length in pattern:
            if not counts[length]:
                del order[bisect_left(order, length)]
    return places


def token_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's ids and its end id, cut into pieces of at most ``window`` ids.

    ``parts_crc32`` holds the checksums of the parts that a piece may be cut into later.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encoder = text_encoder(vocabulary)
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    parts = [] if length == window else [
                        zlib.crc32(piece[4 * at:4 * (at + size)]) for at, size in cuts(length)]
                    for column, value in zip(columns, (doc_id, start, length, zlib.crc32(piece), total,
                                                       parts)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.list_(pa.int64()))],
                names=[c.split()[0] for c in PARTS_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, PARTS_SCHEMA)


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW,
         pieces_per_group: int = PIECES) -> DataFrame:
    """Pack every document's ids into sequences of at most ``window`` ids.

    One row a piece, pieces that were cut to fill a gap included: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A null or empty text is one end id. Repeated rows
    are packed as often as they occur; a null id stays null; an empty table
    gives an empty result. Other columns are not read.
    """
    pieces = stored(token_pieces(docs, vocabulary, window), "pieces")
    groups = -(-pieces.count() // pieces_per_group) or 1
    # A piece's group follows from its content, so a task that runs again packs the same rows.
    grouped = pieces.withColumn("_group", F.pmod(
        F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        lengths, parts_crc32 = rows["length"].tolist(), rows["parts_crc32"].tolist()
        places = pack_lengths(lengths, window)
        first = int(rows["_group"].iloc[0]) << 32
        rows = rows.iloc[[n for n, _, _, _ in places]].reset_index(drop=True)
        cut = [(row, n, part) for row, (n, part, _, _) in enumerate(places) if part >= 0]
        if cut:
            at = [row for row, _, _ in cut]
            starts, sizes = zip(*(cuts(lengths[n])[part] for _, n, part in cut))
            rows.loc[at, "start"] += starts
            rows.loc[at, "length"] = sizes
            rows.loc[at, "ids_crc32"] = [parts_crc32[n][part] for _, n, part in cut]
        rows["sequence_id"] = [first + sequence for _, _, sequence, _ in places]
        rows["offset"] = [offset for _, _, _, offset in places]
        rows["doc_id"] = rows["doc_id"].astype("Int64")
        return rows.drop(columns=["_group", "parts_crc32"])

    return grouped.groupBy("_group").applyInPandas(
        place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
