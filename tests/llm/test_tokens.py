"""Encoding, decoding, counting and storing token ids against the tokenizer libraries."""

import random
import tracemalloc
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from netlens.llm.bpe import PrefixBpe, encode_documents, id_lists
from netlens.llm.encoding import LibraryEncoder, tokenizer_path
from netlens.llm.token_counts import count_long, count_tokens, splice_places, token_tools
from netlens.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from netlens.session import scratch_path

PIECES = [" ", "  ", "\n", "\t", "a", "The", "'s", "12", "é", "中", "\xa0", "<|endoftext|>", "!", "foo", "ing", "\U0001F642", "aaaa"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path("byte_bpe_50k.json")


def made_up_texts(count, length, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randrange(length))) for _ in range(count)]


def library_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_both_encoders_match_the_library(tokenizer):
    texts = made_up_texts(3000, 14) + ["a" * n for n in range(40)] + [" " * n + "x" for n in range(9)]
    wanted = library_ids(tokenizer, texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in LibraryEncoder(tokenizer)(texts)] == wanted
    coder = PrefixBpe(tokenizer)
    assert [x.tolist() for x in coder.encode(texts)] == wanted
    assert [coder.decode(x) for x in wanted] == texts


def test_encode_documents(spark, odd_docs, tokenizer):
    rows = encode_documents(odd_docs, tokenizer, ["n_tokens", "ids", "ids_sha256", "decoded"]).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        (ids,) = library_ids(tokenizer, [row.text])
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), row.text or "")
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert encode_documents(odd_docs.limit(0), tokenizer, ["ids"]).count() == 0


def test_id_lists_take_a_few_bytes_an_id():
    encoded = [np.arange(100_000, dtype="<u4"), np.empty(0, "<u4"), np.full(200_000, 49_999, "<u4")]
    tracemalloc.start()
    column = id_lists(encoded)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert column.to_pylist() == [ids.tolist() for ids in encoded] and id_lists([]).to_pylist() == []
    assert most < 3 * 300_000 * 4


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_count_like_whole_texts(file):
    count, starts = token_tools(tokenizer_path(file))
    texts = made_up_texts(10, 2000, seed=3) + ["a" * 3000, " " * 2000, "ab" * 900 + " x y " + " " * 1500 + "end of"]
    assert [count_long(t, starts, chunk=200, overlap=16) for t in texts] == count(texts)
    texts += ["".join(random.Random(n).choices("中文字。，été!?'st", k=3000)) for n in range(9)]
    places = splice_places(tokenizer_path(file))
    assert [count_long(t, starts, chunk=200, overlap=16, places=places) for t in texts] == count(texts)


def test_long_texts_without_blanks_take_work_in_proportion(tokenizer):
    draw, (count, starts) = random.Random(1), token_tools(tokenizer)
    seen = []

    def counted(text):
        seen.append(len(text))
        return starts(text)

    marked = "".join("".join(draw.choices("中文字語言模型", k=draw.randrange(1, 30))) + "。" for _ in range(70_000))
    for text, most in ((marked, 1.1), ("ab" * 100_000, 6)):
        seen.clear()
        assert count_long(text, counted, places=splice_places(tokenizer)) == count([text])[0]
        assert sum(seen) <= most * len(text)


def test_count_tokens(odd_docs, tokenizer):
    for row in count_tokens(odd_docs, tokenizer, limit=2).collect():
        (ids,) = library_ids(tokenizer, [row.text])
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), len(ids), len(ids) > 2)


@pytest.mark.parametrize("highest", [1, 3, 50_257, 2**32 - 1])
def test_blocks_round_trip(highest):
    draw = np.random.default_rng(1)
    for size in (0, 1, 127, 128, 129, 5000):
        ids = (draw.random(size) ** 6 * highest).astype("<u4")
        assert (unpack_ids(*pack_ids(ids), size) == ids).all()


def test_token_files_keep_order_and_ids(spark, odd_docs, tokenizer):
    path = scratch_path(spark, "token-test")
    write_token_files(odd_docs.repartition(3), path, tokenizer)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.doc_id for r in rows] == [d.doc_id for d in docs]
    start = 0
    for row, ids in zip(rows, library_ids(tokenizer, [d.text for d in docs]), strict=True):
        stored = np.frombuffer(row.ids, "<u4")
        assert row.start == start and stored.tolist() == [*ids, 2]
        assert crc32(row.ids) == crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(stored)
    empty = scratch_path(spark, "token-test")
    write_token_files(odd_docs.limit(0), empty, tokenizer)
    assert read_token_files(spark, empty).count() == 0
