"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders, other words lose
case and outer punctuation.  Windows of eight template words are hashed and joined with those of the
benchmark.  A window counts only if its slots can be a re-parameterised copy: wherever the question
repeats a value, the document must repeat the value it has there instead.  The words under a question's
windows add up, so an edit or a partial quote hides no question.  Everything runs in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.session import stored

WINDOW = 8
#: Share of a question's words that a document must hold, or words in a row.
COVERAGE, STRETCH = 0.5, 13
#: Share of a short question's words that must stand near one half of it.
ALIKE = 0.8
#: Words on either side of a half in which the rest of its question is looked for.
AROUND = WINDOW + 1
#: Words that a window must have beside its placeholders; with fewer, or in shorter windows, the values must be equal.
LITERALS = 4
#: Questions of fewer words match only documents that consist of them.
SHORTEST = 3
#: Windows whose words travel together; longer texts are cut into such parts, which overlap.
PART = 64
#: Benchmark windows up to which they are broadcast (about 60 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
NUMBERS = "<number>"
NAMES = "<name>"
UNITS = "<unit>"
UNIT_WORDS = [
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters",
    "g", "kg", "mg", "gram", "grams", "pound", "pounds", "ounce", "ounces", "ton", "tons", "liter", "liters", "ml",
    "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "mph", "kmh",
]
#: Stands before a capitalised word, whatever comes before it.
NAME_MARK = "\u0001"
NAME = r"(?<!\S)(?=\p{Lu}\p{Ll})"
PUNCTUATION = r"""[.,;:!?"'()\[\]]+"""
BLANKS = " \t\n\r\f\x0b"


def _template(word: Column) -> Column:
    return (F.when(word.startswith(NAME_MARK), NAMES).when(word.rlike("[0-9]"), NUMBERS)
            .when(word.isin(UNIT_WORDS), UNITS).otherwise(word))


def template_words(text: Column) -> Column:
    """The words of ``text`` without punctuation and case."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(text, PUNCTUATION, ""), NAME, NAME_MARK))
    return F.split(F.btrim(plain, F.lit(BLANKS)), f"[{BLANKS}]+")


def template_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, n_words, words, at, window): each window's hash, and the line of words that holds it from index ``at``.

    There are windows of each of ``lengths``; those under SHORTEST words only of whole texts.  The line also holds the AROUND words on either side.
    """
    longest = max(lengths)
    words = docs.select("doc_id", template_words(F.col("text")).alias("_words")).filter("_words[0] != ''")
    parts = words.select("doc_id", F.size("_words").alias("n_words"), "_words", F.explode(
        F.sequence(F.lit(1), F.size("_words"), F.lit(PART))).alias("_start"))
    around = AROUND if len(lengths) > 1 else 0
    before = F.least(F.col("_start") - 1, F.lit(around))
    parts = parts.select(
        "doc_id", "n_words", before.alias("_before"),
        F.array_join(F.slice("_words", F.col("_start") - before, before + PART + longest - 1 + around), " ").alias("words"),
        F.transform(F.slice("_words", F.col("_start"), PART + longest - 1), _template).alias("_part"))

    def hashes(length):
        last = F.least(F.lit(PART), F.size("_part") - length + 1)
        return F.when((last > 0) & (F.lit(length >= SHORTEST) | (F.col("n_words") == length)), F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda i: F.xxhash64(F.slice("_part", i, length))))

    parts = parts.select("doc_id", "n_words", "words", "_before", F.explode(F.array(*map(hashes, lengths))).alias("_hashes"))
    return parts.select("doc_id", "n_words", "words", "_before", F.posexplode("_hashes").alias("_at", "window")).select(
        "doc_id", "n_words", "words", (F.col("_before") + F.col("_at")).alias("at"), "window")


def _slots(words: Column) -> Column:
    """The values of the placeholders, in order."""
    return F.filter(words, lambda w: _template(w).isin(NUMBERS, NAMES, UNITS))


def question_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_words, size, window, item_slots, places): the windows of each question and where they start.

    Questions of under two windows also have windows of half their length, one of which any single edit
    leaves whole.  A question shorter than a window is one window.  Each question also counts as written
    without capitals, and as it stands inside a sentence, with a small first letter.
    """
    text = F.btrim("text", F.lit(BLANKS))
    written = F.array(text, F.lower(text), F.concat(F.lower(F.substring(text, 1, 1)), F.substr(text, F.lit(2))))
    items = benchmark.filter("item_id is not null").select("item_id", F.explode(F.array_distinct(written)).alias("text"))
    items = items.select("item_id", template_words(F.col("text")).alias("item_words"))
    n, size, place = F.size("item_words"), F.col("size"), F.col("place")
    items = items.filter("item_words[0] != ''").withColumn("size", F.explode(
        F.when(n < WINDOW, F.array(n)).when(n < 2 * WINDOW, F.array(F.lit(WINDOW), F.floor(n / 2).cast("int")))
        .otherwise(F.array(F.lit(WINDOW)))))
    items = items.withColumn("place", F.explode(F.sequence(F.lit(1), n - size + 1)))
    own = F.slice("item_words", place, size)
    return items.select("item_id", "item_words", "size", "place", F.xxhash64(F.transform(own, _template)).alias("window"),
                        _slots(own).alias("item_slots")).groupBy(
        "item_id", "item_words", "size", "window", "item_slots").agg(F.collect_set("place").alias("places"))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_ids, coverage): documents that hold ``coverage`` of a question's words, or STRETCH in a row.

    A word is held if a window around it is.  ``item_ids`` lists the questions, ``coverage`` is the largest
    share.  Null and blank texts, and rows without a doc_id, match nothing.  Repeated rows of a document
    or a question count once.  A question of fewer than WINDOW words must be there whole, with its own values
    unless the document consists of it.
    """
    size, n = F.col("size"), F.size("item_words")
    items = stored(question_windows(benchmark), "benchmark-windows")
    lengths = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most WINDOW numbers
    known = F.broadcast(items) if items.count() <= BROADCAST_ROWS else items
    found = template_windows(docs.select("doc_id", "text").filter("doc_id is not null"), lengths or [WINDOW]).join(known, "window")
    line, plain = F.split("words", " "), F.split(F.translate("words", NAME_MARK, ""), " ")
    found = found.withColumn("slots", _slots(F.slice(line, F.col("at") + 1, size)))
    pairs = F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new"))
    consistent = F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(pairs["old"]))
    telling = (size - F.size("item_slots") >= F.least(F.lit(LITERALS), size)) & ((size == WINDOW) | (F.col("n_words") == size))
    found = found.filter((F.col("slots") == F.col("item_slots")) | telling & consistent)
    first = F.greatest(F.col("at") + size - n, F.lit(0))
    near = F.slice(plain, first + 1, F.col("at") - first + n + 1)
    alike = F.filter(F.sequence(F.lit(1), n), lambda i: F.array_contains(
        near, F.translate(F.element_at("item_words", i), NAME_MARK, "")))
    inside = F.flatten(F.transform("places", lambda p: F.sequence(p, p + size - 1)))
    held = F.when((size == WINDOW) | (size == n), inside).when(F.size(alike) >= ALIKE * n, alike)
    shares = found.select("doc_id", "item_id", n.alias("n"), held.alias("held")).filter("held is not null").groupBy(
        "doc_id", "item_id").agg(F.max("n").alias("n"), F.array_distinct(F.flatten(F.collect_set("held"))).alias("held"))
    stretch = F.exists("held", lambda p: F.size(F.array_intersect("held", F.sequence(p, p + STRETCH - 1))) == STRETCH)
    shares = shares.withColumn("share", F.size("held") / F.col("n"))
    return shares.filter((F.col("share") >= coverage) | stretch).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("coverage"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds no benchmark question."""
    found = stored(contaminated(docs, benchmark).select("doc_id"), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark questions, with the questions found."""
    return contaminated(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark")))
