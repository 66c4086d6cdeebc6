"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding leaves exactly one token at the end of every prefix of a word.  A token that ends
a prefix is that one if the word's part before it ends with a token that may stand next to it: the
two stay apart when their joined bytes are encoded.  So one pass over a word, which looks at the
vocabulary entries that end at each byte, finds the last token of each prefix; following them back
from the end gives the word's ids.  The time grows with the word's length, whatever its bytes.
"""

from __future__ import annotations

import json
from array import array
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from netlens.llm.batches import kept_in_worker, with_text_columns
from netlens.llm.encoding import BYTE_CHARS, WordCache, tokenizer_path

#: How byte-level vocabularies split a text before bytes are merged.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Token pairs whose compatibility a worker remembers before it starts afresh.
PAIRS = 300_000
#: Words that a worker remembers, next to the coder's own tables.
WORDS = 250_000
#: Bytes of text that are encoded at once: their words are new to a worker's memory together.
TOGETHER = 512 << 10
NEVER = 1 << 60
OUTPUTS = {"n_tokens": "long", "ids": "array<int>", "ids_sha256": "string",
           "decoded": "string", "decoded_sha256": "string"}


class PrefixBpe:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            about = json.load(file)
        vocabulary = about["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in about["added_tokens"]}
        size = max(*vocabulary.values(), *self.added.values()) + 1
        to_byte = {ord(c): b for b, c in BYTE_CHARS.items()}
        self.bytes = [b""] * size
        for token, i in vocabulary.items():
            self.bytes[i] = token.translate(to_byte).encode("latin-1")
        for token, i in self.added.items():
            self.bytes[i] = token.encode()
        self.digits = [str(i) for i in range(size)]
        #: The order of each merge by its pair; for each token, the pair that makes it and when.
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for order, merge in enumerate(about["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = order
            self.made.setdefault(vocabulary[left + right], (*pair, order))
        self.endings = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if len(token) == 1 or i in self.made:
                self.endings.add_word(token, (len(token), i))
        self.endings.make_automaton()
        self.apart: dict[int, bool] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.words = WordCache(self.encode_word, lambda texts: [array("I", self._text(t)).tobytes() for t in texts],
                               list(self.added), WORDS)

    def _edge(self, token: int, right: bool) -> list[tuple[int, int, int]]:
        """The tokens that stand at one edge of ``token`` while it is built: (token, from, until)."""
        edge, until = [], NEVER
        while token in self.made:
            left_part, right_part, since = self.made[token]
            edge.append((token, since, until))
            token, until = right_part if right else left_part, since
        return [*edge, (token, -1, until)]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together are encoded as these two tokens.

        They are unless, at some time, the tokens at the seam merge before either merges with its own
        side.  Of two equal merges that overlap, the left one comes first.
        """
        for a, a_from, a_until in self._edge(left, right=True):
            for b, b_from, b_until in self._edge(right, right=False):
                order = self.rank.get((a, b))
                if order is not None and max(a_from, b_from) < order < a_until and order <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as its byte characters."""
        last, before, apart = [-1] * len(word), [-1] * len(word), self.apart
        for end, (length, token) in self.endings.iter(word):
            if last[end] >= 0:
                continue
            start = end - length
            if start >= 0:
                pair = last[start] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.compatible(last[start], token)
                if not fits:
                    continue
            last[end], before[end] = token, start
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end = before[end]
        ids.reverse()
        return ids

    def _text(self, text: str) -> list[int]:
        if len(self.apart) > PAIRS:
            self.apart.clear()
        ids = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                for word in SPLIT.findall(part):
                    ids += self.encode_word(word.encode().decode("latin-1").translate(BYTE_CHARS))
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4") for ids in self.words(texts)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@kept_in_worker
def prefix_bpe(path: str) -> PrefixBpe:
    """One coder per worker process, kept from task to task."""
    return PrefixBpe(path)


def id_lists(encoded: list[np.ndarray]) -> pa.Array:
    """The ids of each text as a column of lists, made without a Python object for each id."""
    ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<u4"), *encoded]).view(np.int32)))


def encode_documents(docs: DataFrame, tokenizer: str, outputs: list[str], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the chosen ``outputs`` of encoding ``text`` and decoding its ids again.

    ``ids``; ``n_tokens``; ``ids_sha256`` of the decimal ids joined by commas; ``decoded``, the text
    that the ids give; ``decoded_sha256`` of its UTF-8 bytes.  A null text counts as empty, with no
    ids.  Rows are independent: repeated ones give repeated results.
    """

    columns = {"ids": id_lists, "n_tokens": lambda encoded: list(map(len, encoded))}
    single = [name for name in outputs if name not in columns]

    def make():
        coder = prefix_bpe(tokenizer)

        def compute(texts):
            encoded = coder.encode(texts)
            found = {name: [] if name in single else columns[name](encoded) for name in outputs}
            for ids in encoded if single else []:
                listed = ids.tolist()
                made = {"ids_sha256": lambda: sha256(",".join(map(coder.digits.__getitem__, listed)).encode()).hexdigest(),
                        "decoded": lambda: coder.decode(listed),
                        "decoded_sha256": lambda: sha256(coder.decode(listed).encode()).hexdigest()}
                for name in single:
                    found[name].append(made[name]())
            return list(found.values())

        return compute

    return with_text_columns(docs, make, ", ".join(f"{o} {OUTPUTS[o]}" for o in outputs), keep, limit=TOGETHER)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                            ["n_tokens", "ids_sha256", "decoded_sha256"], keep=["doc_id"])
