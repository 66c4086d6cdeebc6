"""Packing documents into sequences: every token once, no gaps, few sequences."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from netlens.llm.encoding import library_encoder, tokenizer_path
from netlens.llm.packing import fill, joined_sequences, pack_documents, plan_sequences


def planned(counts, size):
    """The lengths in each sequence of a plan, in the order of their places."""
    sequences = defaultdict(dict)
    for length, _, first, times, places in plan_sequences(counts, size):
        for sequence in range(first, first + times):
            sequences[sequence] |= dict.fromkeys(places, length)
    return [[s[at] for at in sorted(s)] for _, s in sorted(sequences.items())]


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_the_same_as_filling_one_sequence_after_the_other(seed):
    draw, size = np.random.default_rng(seed), 40
    counts = np.bincount(draw.integers(1, 1 + draw.integers(1, size + 1), 700), minlength=size + 1)
    left, one_by_one = counts.copy(), []
    while left.any():
        one_by_one.append(fill(left, size)[0])
        left -= np.bincount(one_by_one[-1], minlength=size + 1)
    assert planned(counts, size) == one_by_one
    assert len(one_by_one) <= -(-(counts @ np.arange(size + 1)) // size) * 1.05 + 1 or counts[size // 2 + 1:].sum() > 200


def test_shortest_piece_gives_way_to_two_that_fill_the_gap():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    assert fill(counts, 10)[0] == [6, 2, 2]


def test_documents_are_packed_whole(spark, odd_docs):
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    texts = [r.text or "" for r in odd_docs.collect()] + ["word " * n for n in range(0, 300, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    packed = pack_documents(docs, tokenizer, size=64)
    want = {i: [*np.frombuffer(ids, "<u4").tolist(), 2] for i, ids in enumerate(library_encoder(tokenizer)(texts))}
    got, taken = defaultdict(list), defaultdict(list)
    for row in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(got[row.doc_id]) and row.piece == 0 or row.length == 64
        assert row.ids_crc32 == crc32(row.ids) and row.length == len(row.ids) // 4
        got[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        taken[row.sequence_id].append((row.offset, row.offset + row.length))
    assert got == want
    for places in taken.values():
        ends = [0, *(b for _, b in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    joined = joined_sequences(packed).collect()
    assert Counter(t for r in joined for t in np.frombuffer(r.ids, "<u4")) == Counter(t for ids in want.values() for t in ids)
    assert pack_documents(odd_docs, tokenizer).count() == odd_docs.count()
    assert pack_documents(docs.limit(0), tokenizer).count() == 0
