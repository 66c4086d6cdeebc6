"""Quality rules on scripts other than Latin."""

import math
import random

from netlens.llm import quality
from netlens.llm.quality import judge, looks_like_prose

RUSSIAN = "река камень сад письмо окно рынок лето мост свеча лес бумага серебро утро дорога музыка".split()
CHINESE = "河流 石头 花园 信件 窗户 市场 夏天 桥梁 蜡烛 森林 纸张 白银 早晨 旅行 音乐".split()


def test_random_letters_of_any_script_are_noise(spark):
    draw, rows = random.Random(5), []
    for lang, words in (("ru", RUSSIAN), ("zh", CHINESE)):
        letters = sorted(set("".join(words)))
        rows += [(" ".join(draw.choices(words, k=200)), lang, True) for _ in range(40)]
        # made-up noise: words of the usual lengths from random letters
        rows.append((" ".join("".join(draw.choices(letters, k=len(w))) for w in draw.choices(words, k=200)), lang, False))
    docs = spark.createDataFrame(rows, "text string, lang string, good boolean")
    assert all(r.kept == r.good for r in judge(docs).collect())


def test_share_of_capitals_does_not_depend_on_length():
    for size in (100, 1999, 2000, 2001, 50_000):
        assert looks_like_prose(("Aaaa" * size)[:size]) and not looks_like_prose(("AAaa" * size)[:size])


def test_models_larger_than_a_worker_holds_lose_no_ngram(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices(words, k=30)), lang) for i, (words, lang) in enumerate(
        [(RUSSIAN, "ru"), (CHINESE, "zh"), (RUSSIAN, None), (CHINESE, "xx")] * 10)]
    docs = spark.createDataFrame([*rows, (40, None, "ru"), (41, "", None), (42, "new words only", "zh")],
                                 "doc_id long, text string, lang string")
    expected = {r.doc_id: r for r in judge(docs).collect()}
    sizes = [r["count"] for r in quality.ngram_counts(docs).groupBy("lang").count().collect()]
    for largest in (min(sizes), 1):  # one language or all are too large
        monkeypatch.setattr(quality, "LARGEST", largest)
        found = judge(docs).collect()
        assert len(found) == len(expected)
        for row in found:
            same = expected[row.doc_id]
            assert math.isclose(row.log10_prob, same.log10_prob, abs_tol=1e-5) and row.kept == same.kept


def test_results_are_exactly_the_same_however_large_the_models(spark, monkeypatch):
    draw, rows = random.Random(11), []
    for i in range(120):
        words, lang = [(RUSSIAN, "ru"), (CHINESE, "zh"), (RUSSIAN + CHINESE, None)][i % 3]
        text = " ".join(draw.choices(words, k=draw.randrange(5, 90)))
        rows.append((i, text if i % 5 else text.upper() + " ## %% new: " + text[::-1], lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    expected = sorted(map(tuple, judge(docs, keep=["doc_id"]).collect()))
    monkeypatch.setattr(quality, "LARGEST", 1)
    assert sorted(map(tuple, judge(docs, keep=["doc_id"]).collect())) == expected


def test_filter_keeps_the_same_documents_however_large_the_models(spark, monkeypatch):
    draw, letters = random.Random(3), sorted(set("".join(CHINESE)))
    rows = [(i, " ".join(draw.choices(words, k=200)), lang)
            for i, (words, lang) in enumerate([(RUSSIAN, "ru"), (CHINESE, "zh")] * 40)]
    # made-up noise: random letters
    rows.append((80, " ".join("".join(draw.choices(letters, k=2)) for _ in range(200)), "zh"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    expected = sorted(map(tuple, quality.of_good_quality(docs).collect()))
    monkeypatch.setattr(quality, "LARGEST", 100)
    found = quality.of_good_quality(docs)
    assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == expected == sorted(rows[:80])
