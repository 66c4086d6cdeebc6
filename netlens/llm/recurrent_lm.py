"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are lower-case words and an end behind each document.  The most frequent ones form the network's
vocabulary, in classes of equal size: the output layer gives a class, then a word of that class.  All
other words share one entry, and corpus-wide counts tell them apart, so every word has a probability.
Training runs in every task on its own documents, by backpropagation through windows whose state is
carried on; after each round the tasks' weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import text_slices, with_text_columns
from netlens.session import stored

END, OTHER = b" ", b"  "  # no word holds a blank
STATE, CLASSES, PER_CLASS = 32, 64, 64
#: Words whose counts every worker has at hand; those of rarer ones are joined.
FREQUENT = 100_000
WINDOW, BATCH = 32, 128
#: Steps and documents whose words are scored together, and bytes of text whose documents are sorted by length.
SCORED_STEPS, SCORED_TOGETHER, SIDE_BY_SIDE = 16, 1024, 32 << 20
#: Each round learns from another part of the training documents; together they learn from all.
ROUNDS = 4
RATE = 0.01
#: Rows of weights that reach the driver from each round.
SUMS = 8
#: Distinct words that a task counts before it passes their numbers on.
COUNTED = 200_000
#: Exponentials of numbers up to this size, and their sums, are exact enough in float32.
SAFE = 60
#: Words found more often in a window have their gradients added up one word at a time.
OFTEN = 12


def tokens_of(text: str) -> list[bytes]:
    """Words in UTF-8 with A-Z in lower case, which only ASCII white space ends, and the end."""
    return [*text.encode().lower().split(), END]


def tokens_of_all(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``tokens_of`` all texts in a row (null: empty), and how many each text has, without a Python object for each word."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = parts.flatten()
    full = np.flatnonzero(pc.binary_length(words).to_numpy())  # white space at an edge leaves an empty part
    text = pc.list_parent_indices(parts).to_numpy()[full]
    at = np.full(len(full) + len(texts), len(words))
    at[np.arange(len(full)) + text] = full
    return pa.concat_arrays([words, pa.array([END.decode()])]).take(pa.array(at)), np.bincount(text, minlength=len(texts)) + 1


def places_in(known: pa.Array, tokens: pa.Array, other: int) -> np.ndarray:
    """The place of each token among the ``known`` ones, or ``other``."""
    return pc.fill_null(pc.index_in(tokens, value_set=known), other).to_numpy()


def by_text(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """``values`` of all tokens in a row, cut into those of each text."""
    return np.split(values, np.cumsum(lengths)[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Overwrites ``x``."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _by_gate(rows: np.ndarray) -> np.ndarray:
    """Three arrays, one for each gate, from rows that hold the values of all three."""
    return rows.reshape(len(rows), 3, STATE).transpose(1, 0, 2)


def _in_order(tokens: np.ndarray) -> np.ndarray:
    """Places of ``tokens`` from the smallest to the largest; short numbers are sorted much faster."""
    return np.argsort(tokens.astype(np.uint16) if CLASSES * PER_CLASS <= 1 << 16 else tokens, kind="stable")


def _softmax(x: np.ndarray, chosen: np.ndarray, errors: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the ``chosen`` column of each row; ``x`` becomes the mean loss's errors of all columns if asked for."""
    rows = np.arange(len(x))
    if not -SAFE < x.min() <= x.max() < SAFE:
        x -= x.max(1, keepdims=True)
    own = x[rows, chosen]
    sums = np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype)
    if errors:
        x *= (1 / (sums * len(x)))[:, None]
        x[rows, chosen] -= 1 / len(x)
    return own - np.log(sums), x


def _sums_by_word(rows: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``tokens`` and the sum of the rows of each."""
    order = _in_order(tokens)
    ordered, rows = tokens[order], rows.take(order, 0)
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    words, times = ordered[first], np.diff(first, append=len(ordered))
    sums = rows[first]
    for i in range(1, min(OFTEN, times.max())):
        more = np.flatnonzero((times > i) & (times <= OFTEN))
        sums[more] += rows[first[more] + i]
    for i in np.flatnonzero(times > OFTEN):
        rows[first[i]:first[i] + times[i]].sum(0, out=sums[i])
    return words, sums


class GatedNetwork:
    """Gated recurrent units with a class-factored softmax; weights are float32 arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def start(cls, counts: np.ndarray) -> GatedNetwork:
        """Small random weights; the biases give each word its share of ``counts``."""
        draw, size = np.random.default_rng(1), CLASSES * PER_CLASS
        shares = np.full(size, 0.5)
        shares[:len(counts)] += counts
        shares = shares.reshape(CLASSES, PER_CLASS)

        def small(*shape):
            return (draw.standard_normal(shape) * 0.1).astype(np.float32)

        return cls({
            "input": small(size, 3 * STATE), "state": small(STATE, 3 * STATE),
            "class": small(STATE, CLASSES), "class_bias": np.log(shares.sum(1) / shares.sum()).astype(np.float32),
            "word": small(CLASSES, STATE, PER_CLASS),
            "word_bias": np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32)})

    def step(self, state: np.ndarray, tokens: np.ndarray, recurrent: np.ndarray):
        """The next state, and what its gradient needs; ``recurrent`` has the state's weights by gate."""
        given, kept = _by_gate(self.weights["input"].take(tokens, 0)), state @ recurrent
        kept[:2] += given[:2]
        (keep, reset), inner = _sigmoid(kept[:2]), kept[2]
        new = reset * inner
        new += given[2]
        np.tanh(new, out=new)
        lead = state - new
        after = keep * lead
        after += new
        return after, (state, keep, reset, inner, new, lead)

    def log_probabilities(self, states: np.ndarray, tokens: np.ndarray, gradient: dict | None = None):
        """Log-probability of each token after its state; with ``gradient``, also fills it for the mean loss and returns the states' part."""
        w, order = self.weights, _in_order(tokens)
        states, (classes, places) = states.take(order, 0), np.divmod(tokens[order], PER_CLASS)
        learns = gradient is not None
        outside = states @ w["class"]
        outside += w["class_bias"]
        by_class, error = _softmax(outside, classes, learns)
        inside = np.empty((len(tokens), PER_CLASS), np.result_type(states, w["word"]))
        cuts = np.searchsorted(classes, np.arange(CLASSES + 1))
        parts = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts))]
        for c, part in parts:
            np.matmul(states[part], w["word"][c], out=inside[part])
        inside += w["word_bias"].take(classes, 0)
        by_word, inner = _softmax(inside, places, learns)
        logs = np.empty_like(by_word)
        logs[order] = by_class + by_word
        if not learns:
            return logs
        gradient["class"], gradient["class_bias"] = states.T @ error, np.ones(len(error), error.dtype) @ error
        found, ones = np.empty_like(states, inner.dtype), np.ones(len(tokens), inner.dtype)
        for c, part in parts:
            np.matmul(states[part].T, inner[part], out=gradient["word"][c])
            np.matmul(ones[part], inner[part], out=gradient["word_bias"][c])
            np.matmul(inner[part], w["word"][c].T, out=found[part])
        found += error @ w["class"].T
        back = np.empty_like(found)
        back[order] = found
        return logs, back

    def windows(self, documents: list[np.ndarray], size: int = WINDOW, remember: bool = True,
                begins: list[np.ndarray] | None = None):
        """Documents side by side, longest first, in windows: (documents' order, steps of (state, tokens, memory)).

        Each may be a row of several documents; ``begins`` then says which tokens start from an empty state.
        """
        order = np.argsort([-len(d) for d in documents], kind="stable")
        lengths = np.array([len(documents[i]) for i in order])
        flat, starts = np.concatenate([documents[i] for i in order]), np.cumsum(lengths) - lengths
        carried = None if begins is None else ~np.concatenate([begins[i] for i in order])[:, None]
        lives = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
        state = np.zeros((len(order), STATE), np.float32)
        for first in range(0, lengths[0], size):
            steps, recurrent = [], np.ascontiguousarray(_by_gate(self.weights["state"]))
            for t in range(first, min(first + size, lengths[0])):
                at = starts[:lives[t]] + t
                tokens, before = flat[at], state[:lives[t]]
                if carried is not None and not (goes_on := carried[at]).all():
                    before = before * goes_on
                state, memory = self.step(before, tokens, recurrent)
                steps.append((before, tokens, memory if remember else None))
            yield order, steps

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log-likelihood of each document; the state is carried through its whole length."""
        sums, by_length = np.zeros(len(documents)), np.argsort([len(d) for d in documents], kind="stable")
        for first in range(0, len(documents), SCORED_TOGETHER):
            group = by_length[first:first + SCORED_TOGETHER]
            for order, steps in self.windows([documents[i] for i in group], SCORED_STEPS, remember=False):
                logs = self.log_probabilities(np.concatenate([s for s, _, _ in steps]), np.concatenate([t for _, t, _ in steps]))
                which = np.concatenate([order[:len(t)] for _, t, _ in steps])
                sums[group] += np.bincount(which, logs, len(group))
        return sums

    def gradient(self, steps: list) -> dict[str, np.ndarray]:
        """Gradient of the mean loss of a window; nothing flows back beyond its start."""
        w = self.weights
        found = {k: np.zeros(v.shape, v.dtype) for k, v in w.items()}
        states, tokens = (np.concatenate([s[i] for s in steps]) for i in (0, 1))
        _, back = self.log_probabilities(states, tokens, found)
        given, total = np.empty((3, len(tokens), STATE), back.dtype), np.zeros((3, STATE, STATE), back.dtype)
        later, end, recurrent = back[:0], len(tokens), np.ascontiguousarray(_by_gate(w["state"]).transpose(0, 2, 1))
        alive = states.any(1, keepdims=True)
        for _, now, (state, keep, reset, inner, new, lead) in reversed(steps):
            at = slice(end - len(now), end)
            if len(later) < len(now):
                later = np.concatenate([later, np.zeros((len(now) - len(later), STATE), back.dtype)])
            passed = later * keep
            change = later - passed
            through = new * new
            through *= change
            np.subtract(change, through, out=through)
            kept = given[:, at]
            change *= keep
            np.multiply(change, lead, out=kept[0])
            np.multiply(through, reset, out=kept[2])
            np.multiply(kept[2], inner, out=kept[1])
            kept[1] *= 1 - reset
            total += state.T @ kept
            before = kept @ recurrent
            later = passed
            later += back[at]
            for part in before:
                later += part
            if not alive[at].all():
                later *= alive[at]  # an empty state begins a document: nothing lies before it
            kept[2] = through
            end = at.start
        found["state"][:] = total.transpose(1, 0, 2).reshape(STATE, 3 * STATE)
        words, sums = _sums_by_word(given.transpose(1, 0, 2).reshape(len(tokens), 3 * STATE), tokens)
        found["input"][words] = sums
        return found

    def learn(self, documents: list[np.ndarray], memory: dict) -> None:
        """One pass over ``documents``; ``memory`` keeps the step sizes (Adam).

        They are laid end to end and cut into BATCH rows of one length, so that every window is full.  The input
        weights of a word change only in windows that hold it.
        """
        flat = np.concatenate(documents)
        begins = np.zeros(len(flat), bool)
        begins[np.cumsum([0, *map(len, documents[:-1])])] = True
        rows, begins = (np.array_split(x, min(BATCH, len(flat))) for x in (flat, begins))
        for _, steps in self.windows(rows, begins=begins):
            memory["n"] = n = memory.get("n", 0) + 1
            seen = np.flatnonzero(np.bincount(np.concatenate([t for _, t, _ in steps])))
            for k, g in self.gradient(steps).items():
                if k not in memory:
                    memory[k] = np.zeros_like(g), np.zeros_like(g)
                mean, square = memory[k]
                at = seen if k == "input" else slice(None)
                g = g[at]
                m, q = mean[at], square[at]
                m *= 0.9
                m += g
                q *= 0.99
                q += np.multiply(g, g, out=g)
                mean[at], square[at] = m, q
                np.sqrt(q, out=g)  # both sums are ten times the mean and its root, so their quotient is the same
                g += 1e-5 * (scale := np.sqrt(1 - 0.99 ** n))
                np.divide(m, g, out=g)
                g *= RATE * scale / (1 - 0.9 ** n)
                self.weights[k][at] -= g


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) over all ``docs``, added up in each task before they are shuffled."""

    def count(batches):
        def added_up(parts):
            return pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

        parts, rows = [], 0
        for part in text_slices(batches, "text"):
            found = tokens_of_all(part.column("text"))[0].value_counts()
            parts.append(pa.table({"word": found.field("values"), "n": found.field("counts")}))
            rows += len(found)
            if rows > 2 * COUNTED:
                parts = [added_up(parts)]
                rows = len(parts[0])
                if rows > COUNTED:
                    yield from parts[0].to_batches()
                    parts, rows = [], 0
        if parts:
            yield from added_up(parts).to_batches()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """The words above the count that more than ``limit`` words reach, most frequent first."""
    reached = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    lowest = int(reached["n"][reached["words"].cumsum() > limit].max()) if reached["words"].sum() > limit else 0
    found = counts.filter(F.col("n") > lowest).toPandas()
    return found.assign(word=found["word"].map(str.encode)).sort_values(["n", "word"], ascending=[False, True])


def network_ids(frequent: list[bytes]) -> dict[bytes, int]:
    """Ids of the network's words; all others count as the last one, OTHER."""
    return {w: i for i, w in enumerate([*frequent[:CLASSES * PER_CLASS - 1], OTHER])}


def part_of_round(docs: DataFrame, i: int) -> DataFrame:
    """The documents that round ``i`` learns from."""
    return docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == i)


def train(docs: DataFrame, frequent: pd.DataFrame, total: int) -> GatedNetwork:
    """The network after ROUNDS rounds, which together learn from all ``docs`` (doc_id, text)."""
    ids = network_ids(frequent["word"].tolist())
    known_words = pa.array([w.decode() for w in ids if w != OTHER], pa.string())
    known = frequent["n"].to_numpy()[:len(ids) - 1]
    network = GatedNetwork.start(np.append(known, max(0, total - known.sum())))
    names = list(network.weights)
    schema = "tokens long, " + ", ".join(f"`{k}` binary" for k in names)

    def average(rows):
        whole = sum(r["tokens"] for r in rows)
        means = {k: sum(np.frombuffer(r[k], np.float32) * np.float32(r["tokens"] / whole) for r in rows) for k in names}
        return means | {"tokens": whole}

    for i in range(ROUNDS):
        def learn(batches, start=network.weights):
            own, memory, tokens = GatedNetwork({k: v.copy() for k, v in start.items()}), {}, 0
            for part in text_slices(batches, "text"):
                found, lengths = tokens_of_all(part.column("text"))
                own.learn(by_text(places_in(known_words, found, len(known_words)).astype(np.int64), lengths), memory)
                tokens += len(found)
            if tokens:
                yield pa.RecordBatch.from_pylist([{"tokens": tokens} | {k: v.tobytes() for k, v in own.weights.items()}])

        def add(frames):
            rows = [r for f in frames for r in f.to_dict("records")]
            if rows:
                mean = average(rows)
                yield pd.DataFrame([{"tokens": mean["tokens"]} | {k: mean[k].astype(np.float32).tobytes() for k in names}])

        rows = part_of_round(docs, i).select("text").mapInArrow(learn, schema).repartition(SUMS).mapInPandas(add, schema).collect()
        if rows:
            mean = average([r.asDict() for r in rows])
            network = GatedNetwork({k: mean[k].reshape(v.shape).astype(np.float32) for k, v in network.weights.items()})
    return network


def score_documents(docs: DataFrame, training: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score, learned from ``training``.

    ``score`` is the model's log10 probability of the whole text with its end, ``base_score`` that of
    smoothed word counts, ``n_known`` the number of tokens seen in training.  A null text is empty: its
    only token is the end.  An empty training table leaves every token unknown and equally likely.
    """
    counts = stored(count_tokens(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = most_frequent(counts, FREQUENT)
    network = train(training, frequent, total)
    in_network = frequent["n"].iloc[:CLASSES * PER_CLASS - 1].sum()
    rest, rest_distinct = total - int(in_network), max(0, distinct - (CLASSES * PER_CLASS - 1))
    base_size, rest_size = total + 0.5 * (distinct + 1), rest + 0.5 * (rest_distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, network.weights))

    def make():
        table, weights = shared.value
        model, known = GatedNetwork(weights), pa.array(table["word"].map(bytes.decode), pa.string())
        n = np.append(table["n"].to_numpy(), 0)
        base = np.log10((n + 0.5) / base_size)
        others = np.log10((n + 0.5) / rest_size)
        other = CLASSES * PER_CLASS - 1 if len(table) >= CLASSES * PER_CLASS else min(len(table), CLASSES * PER_CLASS - 1)
        others[:other] = 0
        base[-1] = others[-1] = 0  # rare words: added after the join

        def compute(texts):
            at, rare = [], []
            for part in text_slices([pa.record_batch([pa.array(texts, pa.string())], ["text"])], "text"):
                tokens, lengths = tokens_of_all(part.column("text"))
                places = places_in(known, tokens, -1)
                at += by_text(places, lengths)
                ends = np.cumsum([0, *((a < 0).sum() for a in at[-len(lengths):])]).astype(np.int32)
                rare.append(pa.ListArray.from_arrays(pa.array(ends), tokens.filter(pa.array(places < 0))))
            scores = model.score([np.where((a < 0) | (a > other), other, a) for a in at]) / np.log(10)
            return ([len(a) for a in at], [int((a >= 0).sum()) for a in at], [float(base[a].sum()) for a in at],
                    [float(s + others[a].sum()) for s, a in zip(scores, at, strict=True)], pa.concat_arrays(rare))

        return compute

    fields = "n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = with_text_columns(docs, make, fields, keep, limit=SIDE_BY_SIDE)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
    words = scored.select("_row", F.explode("rare").alias("word"))
    n = F.coalesce("n", F.lit(0)) + 0.5
    added = words.join(counts, "word", "left").groupBy("_row").agg(
        F.count_if(F.col("n") > 0).alias("_known"), F.sum(F.log10(n / base_size)).alias("_base"),
        F.sum(F.log10(n / rest_size)).alias("_rest"))
    return scored.drop("rare").join(added, "_row", "left").withColumns({
        "n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)), "train_tokens": F.lit(total).cast("long"),
        "base_score": F.col("base_score") + F.coalesce("_base", F.lit(0.0)),
        "score": F.col("score") + F.coalesce("_rest", F.lit(0.0))}).drop("_row", "_known", "_base", "_rest")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out)
    return score_documents(docs, docs.filter("not held_out"), keep=["doc_id", "held_out"])
