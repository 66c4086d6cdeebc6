"""Language of a text, from pieces of words summed over all segmentations.

A fixed public vocabulary of word pieces is shared by all languages; each language has its own piece
probabilities, learned by expectation maximisation from labelled documents.  The probability of a word
is the sum over every way to cut it into pieces, which a forward pass finds; that of a text is the
product over its words.  A worker computes each word once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import kept_in_worker, with_text_columns
from netlens.llm.encoding import tokenizer_path
from netlens.session import stored

#: Labelled documents per language to learn from, chosen by a hash of doc_id; about as many are taken.
SAMPLE = 1000
ROUNDS = 3
#: Longer words count in parts of so many letters.
LETTERS = 40
#: Probability of a letter that the vocabulary lacks, in any language, and the least of a piece.
UNKNOWN, LEAST = 1e-7, 1e-8
WORDS = 500_000
UNDETERMINED = "und"


class Pieces:
    """Finds the vocabulary's pieces in words; piece 0 stands for a letter that it lacks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        names = sorted(p for p in names if p == p.lower() and (p.removeprefix("▁") or "a").isalpha())
        self.count = len(names) + 1
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(names, 1):
            self.automaton.add_word(piece, i << 6 | min(len(piece), 63))
        self.automaton.make_automaton()

    def lattice(self, words: list[str]):
        """All pieces in ``words`` as (start, end, piece, end within its word), and each word's last end."""
        line = "▁" + "\n▁".join(words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(line)), np.int64).reshape(-1, 2)
        last = found[:, 0] + 1
        first, piece = last - (found[:, 1] & 63), found[:, 1] >> 6
        stops = np.cumsum([len(w) + 2 for w in words]) - 1
        single = np.zeros(len(line) + 1, bool)
        single[last[last - first == 1]] = True
        single[np.minimum(stops + 1, len(line))] |= stops + 1 <= len(line)  # the line ends between words
        lacking = np.flatnonzero(~single[1:]) + 1
        first, last = np.concatenate([first, lacking - 1]), np.concatenate([last, lacking])
        piece = np.concatenate([piece, np.zeros(len(lacking), np.int64)])
        begins = np.concatenate([[0], stops[:-1] + 1])
        offset = last - begins[np.searchsorted(begins, first, side="right") - 1]
        return first, last, piece, offset, begins, stops


def _sweep(size: int, seeds: np.ndarray, source, target, weights, level) -> np.ndarray:
    """Sums over all paths from ``seeds``, level by level; ``weights`` has a column per language."""
    sums = np.zeros((size, weights.shape[1]))
    sums[seeds] = 1
    order = np.lexsort((target, level))
    source, target, weights, level = source[order], target[order], weights[order], level[order]
    cuts = [0, *(np.flatnonzero(np.diff(level)) + 1), len(level)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            new = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            sums[target[a:b][new]] = np.add.reduceat(sums[source[a:b]] * weights[a:b], new, axis=0)
    return sums


def word_logs(pieces: Pieces, words: list[str], probabilities: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language (columns of ``probabilities``, rows are pieces)."""
    first, last, piece, offset, begins, stops = pieces.lattice(words)
    return np.log(_sweep(stops[-1] + 1, begins, first, last, probabilities[piece], offset)[stops])


def expected_pieces(pieces: Pieces, words: list[str], counts: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece occurs in ``words``, averaged over their segmentations."""
    first, last, piece, offset, begins, stops = pieces.lattice(words)
    weights = probabilities[piece][:, None]
    forward = _sweep(stops[-1] + 1, begins, first, last, weights, offset)[:, 0]
    backward = _sweep(stops[-1] + 1, stops, last, first, weights, -(offset - (last - first)))[:, 0]
    word = np.searchsorted(begins, first, side="right") - 1
    share = forward[first] * weights[:, 0] * backward[last] / forward[stops][word]
    return np.bincount(piece, share * counts[word], pieces.count)


def letters(word: str) -> list[str]:
    """The runs of letters in a word, long ones in parts."""
    if not word.isalpha():
        word = "".join(c if c.isalpha() else " " for c in word)
    return [run[i:i + LETTERS] for run in word.split() for i in range(0, len(run), LETTERS)]


@kept_in_worker
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


@dataclass
class LanguageModel:
    vocabulary: str
    languages: list[str]
    probabilities: np.ndarray


def learn_languages(labelled: DataFrame, vocabulary: str, sample: int = SAMPLE, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of each ``lang`` in ``labelled`` (doc_id, text, lang); null labels teach nothing.

    About ``sample`` documents of each language are read, chosen by a hash of doc_id.
    """
    known = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")
    sizes = dict(sorted(known.groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModel(vocabulary, [], np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                raw = Counter(chain.from_iterable(t.lower().split() for t in texts))
                words = Counter()
                for word, n in raw.items():
                    for run in letters(word):
                        words[run] += n
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    counts = chosen.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    counts = stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    size, languages = pieces_of(vocabulary).count, list(sizes)
    probabilities = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        current = {lang: probabilities[:, i] for i, lang in enumerate(languages)}

        def expect(frames, current=current):
            pieces = pieces_of(vocabulary)
            for frame in frames:
                for lang, rows in frame.groupby("lang"):
                    n = expected_pieces(pieces, rows["word"].tolist(), rows["n"].to_numpy(), current[lang])
                    at = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "piece": at, "n": n[at]})

        found = counts.mapInPandas(expect, "lang string, piece int, n double").groupBy("lang", "piece").agg(
            F.sum("n").alias("n")).toPandas()
        totals = np.zeros_like(probabilities)
        totals[found["piece"], found["lang"].map(languages.index)] = found["n"]
        probabilities = np.maximum(totals / np.maximum(totals.sum(0), 1), LEAST)
        probabilities[0] = UNKNOWN
    return LanguageModel(vocabulary, languages, probabilities)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred and its posterior probability, ``score``, all languages being as likely before.

    Null texts and texts without a letter are ``und`` with score 0, as is any text if no language was
    learned.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        learned = shared.value
        pieces, count = pieces_of(learned.vocabulary), len(learned.languages)
        row: dict[str, int] = {}
        logs = [np.zeros((0, count))]

        def learn(words: set[str]) -> None:
            runs = [letters(w) for w in words]
            distinct = list({r for rs in runs for r in rs})
            at = {r: i for i, r in enumerate(distinct)}
            found = word_logs(pieces, distinct, learned.probabilities) if distinct else logs[0][:0]
            sizes = np.array([len(rs) for rs in runs])
            sums = np.concatenate([np.zeros((1, count)), np.cumsum(found[[at[r] for rs in runs for r in rs]], 0)])
            ends = np.cumsum(sizes)
            row.update(zip(words, range(len(row), len(row) + len(words)), strict=True))
            logs[0] = np.concatenate([logs[0], sums[ends] - sums[ends - sizes]])

        def compute(texts):
            if len(row) > WORDS:
                row.clear()
                logs[0] = logs[0][:0]
            split = [t.lower().split() for t in texts]
            if count and (new := set().union(*split).difference(row)):
                learn(new)
            names, scores = [], []
            for words in split:
                total = logs[0][list(map(row.__getitem__, words))].sum(0) if count else np.zeros(0)
                if not total.any():  # no letter
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                best = int(total.argmax())
                names.append(learned.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            return names, scores

        return compute

    return with_text_columns(docs, make, "lang_pred string, score double", keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out)
    model = learn_languages(docs.filter("not held_out"), tokenizer_path("piece_bpe_32k.model"))
    return identify(docs, model, keep=["doc_id", "held_out"])
