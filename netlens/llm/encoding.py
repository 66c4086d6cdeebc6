"""Token ids of whole texts, encoded word by word with remembered words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

from netlens.llm.batches import kept_in_worker

#: Words that one worker remembers (about 150 MB).
WORDS = 700_000
#: White space that a cut in front of a blank would tear apart.
TORN = re.compile(r"\s (?:\s|\Z)")
#: Marks that end a word as a piece of their own when letters stand before them.
MARKS = '.,;:!?|#$%&*+-/=@^_~"()[]{}<>'


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_chars() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the others in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


BYTE_CHARS = byte_chars()


class WordCache:
    """Encode texts to little-endian uint32 ids word by word, computing each word once.

    For byte-level pair encoding that splits a text at white space before it merges bytes.  Such a
    split always starts a new word at a blank that stands between a non-blank and anything, or
    between white space and a non-blank.  A text is cut there, and its ids are those of its pieces.
    Texts with longer white space or with a special token, whose text may span blanks, are encoded
    whole.  ``merge`` gives the ids of a word in byte characters, ``encode`` those of whole texts.
    """

    def __init__(self, merge: Callable[[str], list[int]], encode: Callable[[list[str]], list[bytes]],
                 special: list[str], limit: int = WORDS):
        self.merge, self.encode, self.limit = merge, encode, limit
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}
        self.odd: set[str] = set()

    def _spelled(self, word: str, blank: str) -> bytes | None:
        """The ids of letters with marks behind them, after ``blank`` or nothing; None for other words."""
        stem = word.rstrip(MARKS)
        if not stem.isalpha():
            return None
        if (tail := word[len(stem):]) not in self.marks:
            self.marks[tail] = self.encode([tail])[0]
        if not blank or (ids := self.known.get(stem)) is None:
            ids = array("I", self.merge((blank + stem).encode().decode("latin-1").translate(BYTE_CHARS))).tobytes()
            if blank:
                self.known[stem] = ids
        return ids + self.marks[tail]

    def _learn(self, words: set[str]) -> None:
        """Words of letters and marks, also two around a line break, go straight to the merges, others to ``encode``."""
        known, rest = self.known, []
        for word in words:
            if (ids := self.before.get(word)) is None and (ids := self._spelled(word, " ")) is None:
                first, line_break, second = word.partition("\n")
                if line_break and (start := self._spelled(first, " ")) and (end := self._spelled(second, "")):
                    if line_break not in self.marks:
                        self.marks[line_break] = self.encode([line_break])[0]
                    ids = start + self.marks[line_break] + end
                else:
                    rest.append(word)
                    continue
            known[word] = ids
        pieces = [w[1:] if w[:1] == " " else f" {w}" for w in rest]
        known.update(zip(rest, self.encode(pieces), strict=True))
        self.odd.update(w for w, p in zip(rest, pieces, strict=True)
                        if not (p.isprintable() and p[-1:].strip()) or self.special and self.special.search(p))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.limit // 2:  # words that come again move on, the others go with the next turn
            self.before, self.known = self.known, {}
            self.odd.intersection_update(self.before)
        split = [t.split(" ") for t in texts]
        for words in split:
            words[0] = f" {words[0]}"  # the only one with a blank: it follows none in the text
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [i for i, ids in enumerate(found) if None in ids]
        new = {w for i in gaps for w, x in zip(split[i], found[i], strict=True) if x is None}
        self._learn(new)
        for i in gaps:
            found[i] = [self.known[w] if x is None else x for w, x in zip(split[i], found[i], strict=True)]
        return [self.encode([text])[0] if self._torn(text, words) else b"".join(ids)
                for text, words, ids in zip(texts, split, found, strict=True)]

    def _torn(self, text: str, words: list[str]) -> bool:
        return not self.odd.isdisjoint(words) and bool(
            TORN.search(text) or self.special and self.special.search(text))


class LibraryEncoder:
    """Ids that the tokenizers library gives, without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        about = json.loads(self.tokenizer.to_str())
        special = [t["content"] for t in about["added_tokens"]]
        split = about["pre_tokenizer"] or {}
        by_word = (about["normalizer"] is None and about["model"]["type"] == "BPE"
                   and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"])
        merge = self.tokenizer.model.tokenize
        self.encode = WordCache(lambda word: [t.id for t in merge(word)], self._plain, special) if by_word else self._plain

    def _plain(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        return self.encode(texts)


@kept_in_worker
def library_encoder(path: str) -> LibraryEncoder:
    """One encoder per worker process, kept from task to task."""
    return LibraryEncoder(path)
