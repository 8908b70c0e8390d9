"""Token ids, counts, packing and files against the tokenizers library."""

import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm import packing, token_counts, token_files
from eventlake.llm.common import HELD, held_by_worker
from eventlake.llm.tokens import TextEncoder, tokenizer_file

TEXTS = st.text(st.sampled_from("aeTHst'\"., \n\t12éÉΣİ好\u0301\x1c\xa0<|>"), max_size=60)


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_ids_and_counts_equal_the_library(text):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = tokenizer_file(name)
        if name not in LIBRARY:
            LIBRARY[name] = (Tokenizer.from_file(path), TextEncoder(path),
                             token_counts.TokenCounter(path) if name.startswith("word") else None)
        library, encoder, counter = LIBRARY[name]
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want
        assert counter is None or counter.count(["x", text, "y"])[1] == len(want)


LIBRARY: dict = {}


def test_a_worker_holds_one_large_object_at_a_time():
    made = []

    @held_by_worker
    def first(key):
        made.append(key)
        return [key]

    @held_by_worker
    def second(key):
        return first(key) + [second]

    assert first(1) is first(1) and made == [1]
    assert second(2) is second(2) and made == [1, 2] and len(HELD) == 1
    assert first(1) == [1] and made == [1, 2, 1]


def test_a_full_memory_keeps_frequent_pieces(word_vocabulary):
    encoder = TextEncoder(word_vocabulary, remember=100)
    frequent = [f"often{n}" for n in range(40)]
    read = []
    encoder.known.compute = lambda piece, encode=encoder.encode_piece: read.append(piece) or encode(piece)
    whole = TextEncoder(word_vocabulary)
    for part in range(30):
        text = " ".join(frequent + [f"once{part}x{n}" for n in range(20)])
        assert encoder.encode(text) == whole.encode(text)
        assert len(encoder.known) <= 160
    assert len(read) == 40 + 30 * 20


def test_counts_of_all_rows(docs, word_vocabulary):
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, word_vocabulary).collect())
    want = {(i, len((t or "").encode()), len(library_ids(word_vocabulary, t))) for i, t in rows}
    assert set(got) == want and sum(got.values()) == docs.count()
    assert token_counts.count_tokens(docs.limit(0), word_vocabulary).count() == 0


def test_a_small_state_table_changes_no_count(word_vocabulary):
    counter = token_counts.TokenCounter(word_vocabulary, states=5)
    texts = ["winter river", "a" * 500, "stones, lamps"]
    assert [counter.count([t])[0] for t in texts] == [
        len(library_ids(word_vocabulary, t)) for t in texts]


def test_every_id_is_packed_once(docs, word_vocabulary):
    got = packing.pack(docs, word_vocabulary, pieces_per_group=20).collect()
    filled = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.WINDOW
    texts = {}
    for r in docs.collect():
        ids = np.array([*library_ids(word_vocabulary, r.text), packing.END_ID], "<u4")
        texts.setdefault((r.doc_id, len(ids)), []).append(ids)
    packed = {key: np.zeros(key[1], int) for key in texts}
    for r in got:
        key, piece = (r.doc_id, r.doc_tokens), slice(r.start, r.start + r.length)
        assert r.ids_crc32 in {zlib.crc32(ids[piece].tobytes()) for ids in texts[key]}
        packed[key][piece] += 1
    assert packed.keys() == texts.keys()
    assert all((times == len(texts[key])).all() for key, times in packed.items())
    assert packing.pack(docs.limit(0), word_vocabulary).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(1, 4096), max_size=60))
def test_every_place_of_every_piece_is_packed(lengths):
    check_places(lengths)


def check_places(lengths):
    """Each place of each piece lies in one window, without gaps; returns the share of padding."""
    packed = [np.zeros(length, int) for length in lengths]
    filled = Counter()
    places = packing.pack_lengths(lengths)
    for n, part, sequence, offset in places:
        start, size = (0, lengths[n]) if part < 0 else packing.cuts(lengths[n])[part]
        packed[n][start:start + size] += 1
        assert offset == filled[sequence]
        filled[sequence] += size
    assert all((times == 1).all() for times in packed) and max(filled.values(), default=0) <= 4096
    assert sorted(filled) == list(range(len(filled)))
    return 1 - sum(lengths) / (4096 * max(1, len(filled)))


def test_awkward_lengths_leave_little_padding():
    for lengths in ([2100] * 3000 + [50] * 3000, [2100] * 500, [1500] * 999, [4000, 2049, 1366] * 300):
        assert check_places(lengths) < 0.02
    places = packing.pack_lengths([2048, 1024] * 400)
    assert {part for _, part, _, _ in places} == {-1}  # nothing is cut without need


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=7), st.integers(0, 60))
def test_fullest_equals_trying_everything(counts, room):
    sums = {0}
    for length, times in counts.items():
        sums = {s + n * length for s in sums for n in range(times + 1) if s + n * length <= room}
    chosen = packing.fullest(counts, room)
    assert sum(n * c for n, c in chosen.items()) == max(sums)
    assert all(c <= counts[n] for n, c in chosen.items())


def test_token_files_give_back_every_id(spark, docs, byte_vocabulary, scratch):
    path = os.path.join(scratch, "ids")
    token_files.write_token_files(docs, path, byte_vocabulary)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()),
                                             key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    texts = Counter((r.doc_id, tuple([*library_ids(byte_vocabulary, r.text), 2])) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == texts
    empty = os.path.join(scratch, "none")
    token_files.write_token_files(docs.limit(0), empty, byte_vocabulary)
    assert token_files.token_file_digests(spark, empty).count() == 0


@given(st.lists(st.integers(0, 2 ** 32 - 1), max_size=50), st.integers(1, 9))
def test_planes_round_trip(ids, block):
    values = np.array(ids, "<u4")
    assert token_files.from_planes(token_files.to_planes(values, 4, block), 4).tolist() == ids
