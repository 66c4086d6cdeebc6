"""Language identification and the recurrent language model against plain versions and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from netlens.llm import recurrent_lm
from netlens.llm.encoding import tokenizer_path
from netlens.llm.language_id import expected_pieces, identify, learn_languages, pieces_of, word_logs
from netlens.llm.recurrent_lm import GatedNetwork, score_documents, tokens_of

ENGLISH = "the and of that with this from which have were their about would there been could".split()
GERMAN = "der und die nicht mit eine auch wird sich durch haben werden noch zwischen gegen oder".split()


def test_word_probability_sums_all_segmentations():
    pieces = pieces_of(tokenizer_path("piece_bpe_32k.model"))
    probabilities = np.random.default_rng(1).random((pieces.count, 2))
    ids = {piece: pieces.automaton.get(piece) >> 6 for piece in pieces.automaton.keys()}
    words = ["hello", "a", "thing", "中x", "éa", "ab" * 15]

    def plain(word, language):
        line, sums = "▁" + word, [1.0]
        for end in range(1, len(word) + 2):
            sums.append(sum(sums[a] * probabilities[ids.get(line[a:end], 0), language] for a in range(end)
                            if line[a:end] in ids or end - a == 1))
        return math.log(sums[-1])

    assert np.allclose(word_logs(pieces, words, probabilities), [[plain(w, 0), plain(w, 1)] for w in words])
    expected = expected_pieces(pieces, ["thing", "xy"], np.array([2, 3]), probabilities[:, 0])
    lengths = np.array([1, *map(len, sorted(ids, key=ids.get))])
    assert math.isclose(expected @ lengths, 2 * 6 + 3 * 3)


def test_languages_of_unseen_texts(spark, odd_docs):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words, k=12)), lang) for i in range(60) for lang, words in (("en", ENGLISH), ("de", GERMAN))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.filter("doc_id < 30"), tokenizer_path("piece_bpe_32k.model"))
    found = identify(docs.filter("doc_id >= 30"), model).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    odd = identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    for row in odd:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or ""))) and 0 <= row.score <= 1
    nothing = learn_languages(docs.limit(0), tokenizer_path("piece_bpe_32k.model"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}


def test_tokens_of_many_texts():
    texts = ["", None, " ", "One", "\t a\x0bB\x1fc \xa0É İ\n", "x" * 9, "\r\n\x0c", "two  Words "]
    column = pa.array(["cut off", *texts]).slice(1)
    tokens, lengths = recurrent_lm.tokens_of_all(column)
    expected = [tokens_of(t or "") for t in texts]
    assert [t.encode() for t in tokens.to_pylist()] == sum(expected, []) and lengths.tolist() == list(map(len, expected))
    assert recurrent_lm.places_in(pa.array(["one", " "]), tokens, 7).tolist()[:5] == [1, 1, 1, 0, 1]


def test_gradient_matches_differences():
    draw = np.random.default_rng(0)
    network = GatedNetwork.start(np.arange(1000)[::-1])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    docs = [draw.integers(0, 1024, n) for n in (7, 5, 3)]
    ((_, steps),) = network.windows(docs)
    for name, gradient in network.gradient(steps).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for change in (1e-5, -2e-5):
            network.weights[name][at] += change
            losses.append(-network.score(docs).sum() / 15)
        network.weights[name][at] += 1e-5
        assert math.isclose(gradient[at], (losses[0] - losses[1]) / 2e-5, rel_tol=1e-3)


def test_documents_in_one_row_do_not_touch_each_other():
    draw, network = np.random.default_rng(0), GatedNetwork.start(np.arange(1000)[::-1])
    docs = [draw.integers(0, 1024, n) for n in (9, 7, 5, 3)]
    begins = [np.arange(16) % 9 == 0, np.arange(8) % 5 == 0]
    ((_, alone),) = network.windows(docs)
    ((_, joined),) = network.windows([np.concatenate(docs[:2]), np.concatenate(docs[2:])], begins=begins)
    found, expected = network.gradient(joined), network.gradient(alone)
    assert all(np.allclose(found[k], expected[k], atol=1e-6) for k in expected)


def test_windows_are_full_beside_a_long_document():
    draw, network, memory = np.random.default_rng(0), GatedNetwork.start(np.arange(1000)[::-1]), {}
    docs = [draw.integers(0, 1024, n) for n in (3000, *[50] * 200)]
    network.learn(docs, memory)
    assert memory["n"] == math.ceil(math.ceil(13_000 / recurrent_lm.BATCH) / recurrent_lm.WINDOW)


def test_probabilities_add_up_to_one():
    network, size = GatedNetwork.start(np.arange(100)), recurrent_lm.CLASSES * recurrent_lm.PER_CLASS
    states = np.repeat(np.random.default_rng(0).standard_normal((1, recurrent_lm.STATE)).astype(np.float32), size, 0)
    assert math.isclose(np.exp(network.log_probabilities(states, np.arange(size))).sum(), 1, rel_tol=1e-4)


def test_gradients_of_rare_and_frequent_words_are_added_up():
    draw = np.random.default_rng(0)
    tokens, rows = np.minimum(draw.zipf(1.3, 2000), 500), draw.standard_normal((2000, 5))
    expected = np.zeros((501, 5))
    np.add.at(expected, tokens, rows)
    words, sums = recurrent_lm._sums_by_word(rows, tokens)
    assert words.tolist() == sorted(set(tokens.tolist())) and np.allclose(sums, expected[words])


def test_large_outputs_do_not_overflow():
    rows = np.array([[500, 499], [-500, -501], [0, 1]], np.float32)
    logs, _ = recurrent_lm._softmax(rows, np.array([0, 0, 1]), False)
    assert np.allclose(logs, -math.log(1 + math.exp(-1)))


def test_network_tells_4095_words_apart_and_learns_from_every_document(spark, odd_docs):
    assert len(recurrent_lm.network_ids([b"%d" % i for i in range(9000)])) == 4096
    docs = odd_docs.select("doc_id").unionByName(spark.range(100, 300).toDF("doc_id"))
    learned = Counter(r.doc_id for i in range(recurrent_lm.ROUNDS) for r in recurrent_lm.part_of_round(docs, i).collect())
    assert learned == Counter(r.doc_id for r in docs.collect())


def test_scores(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "FREQUENT", 10)
    draw = random.Random(1)
    texts = [" ".join(draw.choice(ENGLISH[i % 8::8]) for i in range(40)) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(
        odd_docs.select("doc_id", "text"))
    training = docs.filter("doc_id >= 100 or doc_id < 9")
    counts = Counter(w for r in training.collect() for w in tokens_of(r.text or ""))
    total = sum(counts.values())
    rows = score_documents(docs, training).collect()
    assert len(rows) == docs.count()
    for row in rows:
        tokens = tokens_of(row.text or "")
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    unseen = [r for r in rows if 9 <= (r.doc_id or 0) < 100]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_documents(docs, docs.limit(0)).filter("n_known > 0").count() == 0
