"""Token counts of texts of any length.

A huge text is encoded in chunks that overlap.  Two neighbouring chunks are spliced in their common
part, in front of a blank between two words where both have a token boundary with the same tokens on
either side: no token crosses such a place, whatever stands farther away.  Vocabularies that split a text
into letters and marks before they merge bytes are also spliced between a letter and a mark.  If the
common part has no such place, it is widened; a text without any, such as one endless word, is encoded in
chunks of double length each time, so the work stays in proportion to the text.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import regex
from pyspark.sql import DataFrame, SparkSession

from netlens.llm.batches import kept_in_worker, with_text_columns
from netlens.llm.encoding import library_encoder, tokenizer_path

CHUNK = 65_536
OVERLAP = 512
LIMIT = 512
#: Where chunks may be spliced: at a blank between words, and between a letter and a mark.
BLANK = regex.compile(r"(?<=\S) (?=\S)")
BLANK_OR_MARK = regex.compile(r"(?<=\S) (?=\S)|(?<=\p{L})(?=[\p{P}\p{S}])")


@kept_in_worker
def sentence_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def token_tools(path: str) -> tuple[Callable, Callable]:
    """(number of tokens of each text, (start, id) of each token of a text) for a tokenizer file.

    A .json file is read by the tokenizers library, a .model file by sentencepiece.  No begin, end or
    added special tokens; special strings inside a text count as the library reads them.
    """
    if path.endswith(".model"):
        pieces = sentence_pieces(path)

        def starts(text):
            found = pieces.encode(text, return_type="proto").pieces
            places = accumulate((len(p.surface) for p in found), initial=0)  # begin counts bytes
            return [(place, p.id) for place, p in zip(places, found, strict=False)]

        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], starts
    encoder = library_encoder(path)

    def starts(text):
        found = encoder.tokenizer.encode(text, add_special_tokens=False)
        return [(a, i) for (a, _), i in zip(found.offsets, found.ids, strict=True)]

    return lambda texts: [len(ids) // 4 for ids in encoder(texts)], starts


def splice_places(path: str) -> regex.Pattern:
    """Where texts may be spliced for a tokenizer file."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"] or {}
        if split.get("type") == "ByteLevel" and split["use_regex"]:
            return BLANK_OR_MARK
    return BLANK


def splice(text: str, left: list[tuple[int, int]], right: list[tuple[int, int]], since: int,
           places: regex.Pattern = BLANK) -> tuple[int, int] | None:
    """Where two encodings agree: the indexes of a token that starts both their further parts.

    Both list (place in ``text``, id); the first place looked at is ``since``.
    """
    starts = {place: i for i, (place, _) in reversed([*enumerate(right)])}
    for i in range(max(1, bisect_left(left, (since, -1))), len(left)):
        place = left[i][0]
        j = starts.get(place)
        if not j or left[i][1] != right[j][1] or left[i - 1] != right[j - 1]:
            continue
        if places.match(text, place) or text[place - 1] == " " and places.match(text, place - 1):
            return i, j
    return None


def count_long(text: str, starts: Callable, chunk: int = CHUNK, overlap: int = OVERLAP,
               places: regex.Pattern = BLANK) -> int:
    """The tokens of ``text``, encoded in chunks of about ``chunk`` characters."""

    def part(a: int, b: int) -> list[tuple[int, int]]:
        return [(a + place, i) for place, i in starts(text[a:b])]

    begin, end, first, total = 0, min(chunk, len(text)), 0, 0
    current = part(begin, end)
    while end < len(text):
        stop, common, found = min(end + max(chunk, end - begin), len(text)), overlap, None
        while not found:
            since = max(end - common, begin)
            if since == begin or places.search(text, since + 1, end):
                following = part(since, stop)
                found = splice(text, current[first:], following, since, places)
            if since == begin:
                break
            common *= 4
        if found:
            total += found[0]
            begin, end, current, first = since, stop, following, found[1]
        else:  # no place in the whole chunk: encode both chunks as one
            end, current = stop, following
    return total + len(current) - first


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of ``text``.

    A null text counts as empty, with no bytes or tokens.
    """

    def make():
        count, starts = token_tools(tokenizer)
        places = splice_places(tokenizer)

        def compute(texts):
            short = iter(count([t for t in texts if len(t) <= CHUNK]))
            tokens = [next(short) if len(t) <= CHUNK else count_long(t, starts, places=places) for t in texts]
            return [len(t.encode()) for t in texts], tokens, [n > limit for n in tokens]

        return compute

    return with_text_columns(docs, make, "n_bytes long, n_tokens long, over_limit boolean", keep)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                        keep=["doc_id"])
