"""Quality rules: word counts, repetition and character n-gram perplexity.

A modified Kneser-Ney model per language is counted by Spark over all documents that look like prose.
Its n-grams are four characters, packed into 60 bits: Latin letters without accents, and the own letters
of every other script.  It is kept as sorted arrays of packed n-grams with their log-probabilities; where a
language has more than LARGEST n-grams, its counts stay in Spark and are joined with the n-grams of the texts.  Both
ways compute a probability by the same steps and add up whole numbers, so they give exactly the same results.  A document is rejected if its perplexity lies outside a band around its language's
median: above it stand symbols, shouting and noise, below it repeated text.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import begin_task, text_slices, with_text_columns
from netlens.session import stored

ORDER = 4
BITS = 15
#: Code points with letters end here; symbols from OWN on are letters and marks of other scripts.
CODES, OWN = 0x33480, 64
#: N-grams of a model that workers hold at most, and those that a task counts before it passes their numbers on.
LARGEST, COUNTED = 2_000_000, 2_000_000
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Texts that the model learns from have at most this share of symbols and of capitals.
MAX_SYMBOLS, MAX_CAPITALS = 0.01, 0.3
#: Log-probabilities are whole numbers of this part of one, so that their sum does not depend on the order.
PARTS = 1 << 20
#: A document's perplexity may be this many times its language's median, or the median that of it.
BAND = 2.2
METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, log10_prob double")


@lru_cache(maxsize=1)
def alphabet() -> np.ndarray:
    """The symbol of each code point below CODES.

    0 blanks, 1-26 small letters without accents, 27-52 capitals, 53 digits, 54 full stop, 55 comma,
    56 other punctuation, 57 other symbols, 59 anything else.  Letters and marks of other scripts follow
    from OWN on in the order of their code points; where symbols run out they start anew, so only letters of
    scripts far apart share one.
    """
    table, letters = np.full(CODES + 1, 59, np.uint16), 0
    for code in range(CODES):
        char = chr(code)
        kind = unicodedata.category(char)
        base = unicodedata.normalize("NFD", char)[0]
        if char.isspace():
            table[code] = 0
        elif "a" <= base <= "z":
            table[code] = ord(base) - 96
        elif "A" <= base <= "Z":
            table[code] = ord(base) - 38
        elif kind[0] in "LM":
            table[code] = OWN + letters % ((1 << BITS) - OWN)
            letters += 1
        else:
            table[code] = {"N": 53, "P": 56, "S": 57}.get(kind[0], 59)
    table[[ord(c) for c in SYMBOLS]] = 57
    table[ord(".")], table[ord(",")] = 54, 55
    return table


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-gram that ends at each character of all texts, and where each text starts.

    Only blanks lie before a text, whatever text comes before it.
    """
    joined = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = alphabet()[np.minimum(joined, CODES)].astype(np.int64)
    packed = symbols.copy()
    for back in range(1, ORDER):
        packed[back:] |= symbols[:-back] << BITS * back
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]) if texts else np.zeros(0, int)
    for place in range(ORDER - 1):
        packed[starts[starts + place < len(packed)] + place] &= (1 << BITS * (place + 1)) - 1
    return packed, starts


def numbers_of_ngrams(text: str) -> list[dict]:
    found, times = np.unique(ngrams([text])[0], return_counts=True)
    return [{"ngram": g, "times": n} for g, n in zip(found.tolist(), times.tolist(), strict=True)]


def repeated_words(words: list[bytes]) -> int:
    """The words that lie in windows of eight words found twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(windows)]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    change = np.zeros(len(words) + 1, np.int64)
    change[at] += 1
    change[at + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def looks_like_prose(text: str) -> bool:
    capitals = sum(map(str.isupper, text))
    return (sum(map(text.count, SYMBOLS)) <= MAX_SYMBOLS * len(text)
            and capitals <= MAX_CAPITALS * len(text))


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, ngram, n) over all ``docs`` (text, lang) that have a language and look like prose."""

    def count(batches):
        import pyarrow as pa

        begin_task("n-gram counts")
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows_of_totals():
            for lang, (found, n) in totals.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                                                 names=["lang", "ngram", "n"])

        for rows in text_slices(batches, "text"):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(*(rows.column(c).to_pylist() for c in ("text", "lang")), strict=True):
                if looks_like_prose(text):
                    by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                found, n = np.unique(ngrams(texts)[0], return_counts=True)
                old, m = totals.get(lang, (found[:0], n[:0]))
                both, place = np.unique(np.concatenate([old, found]), return_inverse=True)
                totals[lang] = both, np.bincount(place, np.concatenate([m, n]), len(both)).astype(np.int64)
            if sum(len(found) for found, _ in totals.values()) > COUNTED:
                yield from rows_of_totals()
                totals.clear()
        yield from rows_of_totals()

    known = docs.select("text", "lang").filter("text != '' and lang is not null")
    return known.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def discounts(tally: list[int]) -> list[float]:
    """What n-grams seen once, twice and more often give to unseen ones, from the numbers of those seen 1 to 4 times."""
    tally = [max(1, n) for n in tally]
    share = tally[0] / (tally[0] + 2 * tally[1])
    return [float(min(i, max(0.1, i - (i + 1) * share * tally[i] / tally[i - 1]))) for i in (1, 2, 3)]


def whole_logs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * PARTS).astype(np.int32)


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of packed n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        levels = [(grams, counts)]
        for order in range(ORDER - 1, 0, -1):
            levels.append(np.unique(levels[-1][0] & (1 << BITS * order) - 1, return_counts=True))
        self.grams, self.chances, self.contexts, self.back = [], [], [], []
        below = np.array([1 / (1 << BITS)])
        for order, (found, n) in enumerate(reversed(levels), 1):
            less = discounts([int((n == i).sum()) for i in range(1, 5)])
            cut = np.array([0, *less])[np.minimum(n, 3)]
            contexts, place = np.unique(found >> BITS, return_inverse=True)
            once, twice, more = (np.bincount(place, at) for at in (n == 1, n == 2, n > 2))
            total = np.bincount(place, n)
            back = (once * less[0] + twice * less[1] + more * less[2]) / total
            lower = below[np.searchsorted(self.grams[-1], found & (1 << BITS * (order - 1)) - 1)] if self.grams else below
            below = (n - cut) / total[place] + back[place] * lower
            self.grams.append(found)
            self.chances.append(below)
            self.contexts.append(contexts)
            self.back.append(back)
        self.logs = whole_logs(self.chances.pop())

    def unseen(self, grams: np.ndarray, order: int) -> np.ndarray:
        """The probability of the last character of n-grams that the model has not seen."""
        shorter, contexts = grams & (1 << BITS * (order - 1)) - 1, self.contexts[order - 1]
        lower = np.full(len(grams), 1 / (1 << BITS))
        if order > 1:
            at, hit = self.find(shorter, order - 1)
            lower[hit] = self.chances[order - 2][at[hit]]
            if not hit.all():
                lower[~hit] = self.unseen(shorter[~hit], order - 1)
        at = np.minimum(np.searchsorted(contexts, grams >> BITS), len(contexts) - 1)
        return np.where(contexts[at] == grams >> BITS, self.back[order - 1][at], 1) * lower

    def find(self, grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        found = self.grams[order - 1]
        at = np.minimum(np.searchsorted(found, grams), len(found) - 1)
        return at, found[at] == grams

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log-probability, in PARTS, of the last character of each n-gram after the others."""
        at, hit = self.find(grams, ORDER)
        result = self.logs[at]
        if not hit.all():
            result[~hit] = whole_logs(self.unseen(grams[~hit], ORDER))
        return result


def fit_models(docs: DataFrame) -> tuple[dict[str, KneserNey], dict[str, DataFrame]]:
    """A model for each language of ``docs``, and the counts of each language with more than LARGEST n-grams."""
    counts = stored(ngram_counts(docs), "ngram-counts")
    sizes = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    large = {lang: counts.filter(F.col("lang") == lang) for lang, size in sizes.items() if size > LARGEST}
    table = counts.filter(~F.col("lang").isin([*large])).toPandas().sort_values(["lang", "ngram"])
    return {lang: KneserNey(rows["ngram"].to_numpy(), rows["n"].to_numpy()) for lang, rows in table.groupby("lang")}, large


def joined_logs(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (ngram, distinct) with ``log``, as KneserNey has it for one language's ``counts`` (ngram, n)."""
    levels = [counts.select("ngram", "n")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("ngram")
        levels.append(stored(levels[-1].groupBy(shorter).agg(F.count(F.lit(1)).alias("n")), "shorter-ngrams"))
    below = None
    for order, level in enumerate(reversed(levels), 1):
        less = discounts([*level.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()])
        level = level.withColumn("_cut", F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2]))
        context = F.shiftright("ngram", BITS).alias("_context")
        once, twice, more = (F.count_if(seen) for seen in (F.col("n") == 1, F.col("n") == 2, F.col("n") > 2))
        contexts = level.groupBy(context).agg(F.sum("n").alias("_total"), (
            once * F.lit(less[0]) + twice * F.lit(less[1]) + more * F.lit(less[2])).alias("_freed"))
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("ngram")
        found = asked.select(shorter).distinct().join(level, "ngram", "left").withColumn("_context", context).join(
            contexts, "_context", "left")
        lower = F.lit(1 / (1 << BITS))
        if below is not None:
            found = found.withColumn("_shorter", F.col("ngram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))).join(
                below.select(F.col("ngram").alias("_shorter"), F.col("probability").alias("_lower")), "_shorter")
            lower = F.col("_lower")
        below = stored(found.select("ngram", (
            F.coalesce((F.col("n") - F.col("_cut")) / F.col("_total"), F.lit(0.0)) +
            F.coalesce(F.col("_freed") / F.col("_total"), F.lit(1.0)) * lower).alias("probability")), "ngram-probabilities")
    logs = F.pandas_udf(lambda p: pd.Series(whole_logs(p.to_numpy())), "int")
    return below.select("ngram", logs("probability").alias("log"))


def with_large_models(measured: DataFrame, large: dict[str, DataFrame], known: list[str]) -> DataFrame:
    """``measured`` with the means of ``large`` models in ``log10_prob``; its n-grams of each text are dropped."""
    texts = stored(measured.withColumn("_row", F.monotonically_increasing_id()), "ngrams-of-texts")
    means = None
    for lang, counts in large.items():
        own = F.col("lang").isNull() | (F.col("lang") == lang) | ~F.col("lang").isin([*known, *large])
        held = texts.filter(own).select("_row", F.explode("_ngrams").alias("_g")).select("_row", "_g.*")
        mean = held.join(joined_logs(counts, held.select("ngram").distinct()), "ngram").groupBy("_row").agg(
            (F.sum(F.col("times") * F.col("log")) / F.sum("times") / PARTS).alias("_mean"))
        means = mean if means is None else means.unionByName(mean)
    best = means.groupBy("_row").agg(F.max("_mean").alias("_mean"))
    held_by_workers = F.when(~F.isnan("log10_prob"), F.col("log10_prob"))  # NaN: none of their models is for the text
    return texts.join(best, "_row", "left").withColumn("log10_prob", F.greatest(held_by_workers, "_mean")).drop(
        "_row", "_mean", "_ngrams")


def measure(docs: DataFrame, models: dict[str, KneserNey], large: dict[str, DataFrame], keep: list[str]) -> DataFrame:
    """``docs`` with the counts of the base rules and ``log10_prob``, the mean of a character.

    A text whose language is null or has no model gets the best mean that any model gives.  ``keep`` names the
    columns that stay, ``lang`` among them.
    """
    shared, joined = docs.sparkSession.sparkContext.broadcast(models), frozenset(large)

    def make():
        known = shared.value

        def compute(texts, langs):
            rows = []
            for text in texts:
                words = text.encode().split()
                lines = [line for line in text.split("\n") if line.strip(BLANKS)]
                repeated = repeated_words(words)
                rows.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated,
                             len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)))
            means = np.full(len(texts), -np.inf)
            for lang, model in known.items():
                at = [i for i, x in enumerate(langs) if x == lang or x not in known and x not in joined]
                if at:
                    grams, starts = ngrams([texts[i] for i in at])
                    sums = np.add.reduceat(model.log10(grams), starts, dtype=np.int64)
                    means[at] = np.maximum(means[at], sums / np.diff([*starts, len(grams)]) / PARTS)
            columns = [*zip(*rows, strict=True), pd.Series(means).where(np.isfinite(means), None).tolist()]
            return [*columns, [numbers_of_ngrams(t) if x not in known else [] for t, x in zip(texts, langs, strict=True)]
                    ] if joined else columns

        return compute

    if not large:
        return with_text_columns(docs, make, METRICS, keep, also=("lang",))
    fields = METRICS + ", _ngrams array<struct<ngram: long, times: long>>"
    return with_large_models(with_text_columns(docs, make, fields, keep, also=("lang",)), large, [*models])


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (text, lang) with the metrics of the base rules, ``log10_prob`` and ``kept``.

    ``kept`` is false if a base rule fails or the perplexity lies outside the band of the language.
    Null and blank texts have no words and fail.  Documents without a language form a band of their
    own.  Where no document looks like prose there is no model, and only the base rules decide.
    """
    measured = stored(measure(docs, *fit_models(docs), [*dict.fromkeys([*(keep or docs.columns), "lang"])]), "quality")
    middle = measured.filter("not base_failed").groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("log10_prob", 0.5, 10_000).alias("_median"))
    fits = F.abs(F.col("log10_prob") - F.col("_median")) <= float(np.log10(BAND))
    judged = measured.join(F.broadcast(middle), F.col("lang").eqNullSafe(F.col("_lang")), "left")  # a row a language
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True))).drop("_lang", "_median")
    return judged if keep is None or "lang" in keep else judged.drop("lang")


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang")
    return judge(whole, keep=["row"]).filter("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Metrics and verdict of the quality rules for every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
