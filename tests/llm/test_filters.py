"""Near duplicates, quality rules, decontamination, secrets and licences on small made-up documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from netlens.llm import simhash
from netlens.llm.decontamination import contaminated, without_benchmark
from netlens.llm.encoding import tokenizer_path
from netlens.llm.license_scan import find_licenses
from netlens.llm.quality import judge, of_good_quality
from netlens.llm.secret_scan import find_secrets, without_secrets

WORDS = "river stone garden letter window market summer bridge candle forest paper silver morning travel music".split()


def prose(draw, count):
    words = draw.choices(WORDS, k=count)
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, count, 9)) + "."


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [16, 1024])
def test_near_duplicates_against_all_pairs(spark, odd_docs, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    draw, texts = random.Random(2), []
    for _ in range(3):
        words = prose(draw, 150).split()
        for _ in range(25):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").unionByName(
        odd_docs.select("doc_id", "text"))
    rows = simhash.near_duplicates(docs).collect()
    prints = [(d.doc_id, plain_fingerprint(d.text)) for d in docs.collect()]
    assert Counter((r.doc_id, int(r.fingerprint, 16)) for r in rows) == Counter(prints)
    group = {f: {f} for _, f in prints}
    for _, a in prints:
        for _, b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for f in group[b]:
                    group[f] = group[a]
    for row in rows:
        assert row.component_id == min(
            (d for d, f in prints if d is not None and f in group[int(row.fingerprint, 16)]), default=None)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {r.component_id for r in rows} - {None}


def test_trees_connect_what_all_pairs_connect():
    draw = random.Random(3)
    prints = set()
    for base in [draw.getrandbits(64) for _ in range(30)]:
        for _ in range(10):
            prints.add(base ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))))
    links = simhash.tree_links(np.array(sorted(prints), np.uint64).view(np.int64), 4)
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    reached = {}
    for pairs in (links, [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 4]):
        label = {p: p for p in prints}
        for _ in range(40):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        reached[len(reached)] = label
    assert reached[0] == reached[1]


def test_quality_rules(spark, odd_docs):
    draw = random.Random(4)
    good = [prose(draw, 200) for _ in range(40)]
    # made-up junk: symbols between words, shouting, one word over and over
    junk = [" ".join(w + draw.choice(["###", "$$$", "&&&"]) for w in draw.choices(WORDS, k=80)),
            " ".join(w.upper() + "!!" for w in draw.choices(WORDS, k=80)), "stone " * 60]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + junk)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    assert [i for i, r in rows.items() if not r.kept] == [40, 41, 42]
    for row in rows.values():
        words = row.text.split()
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text))
    assert sorted(r.doc_id for r in of_good_quality(docs).collect()) == list(range(40))
    odd = judge(odd_docs).collect()
    assert len(odd) == odd_docs.count() and not any(r.kept for r in odd)
    assert of_good_quality(odd_docs.limit(0)).columns == odd_docs.columns


def test_decontamination_finds_reparameterised_questions(spark, odd_docs):
    question = "Yesterday Tom bought 12 apples and gave 5 apples to a friend, so how many of the 12 apples are left for his lunch?"
    other = "Every train that leaves the old station before noon must carry at least one conductor and one driver."
    texts = [f"Intro. {question} Outro.", question.replace("12", "40").replace("5", "7").replace("Tom", "Ben"),
             question.replace("many of the 12", "many of the 13").replace("Yesterday", "Today"), other[:50], "No question here at all."]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(1, question), (2, other), (2, other), (3, None), (None, "x")], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in contaminated(docs, benchmark).collect()}
    assert found == {100: [1], 101: [1], 102: [1]}
    left = without_benchmark(docs, benchmark)
    assert left.count() == docs.count() - 3 and left.columns == docs.columns
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def found_questions(spark, texts, questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in contaminated(docs, benchmark).collect()}
    return [found.get(i, []) for i in range(len(texts))]


def test_edited_and_partly_quoted_questions_are_found(spark):
    long = ("every train that leaves the old station before noon must carry at least one conductor and one driver "
            "so how many people work on seven trains that leave the old station before noon on a normal day").split()
    short = "which river flows past the old castle near our town".split()
    edits = [" ".join([*q[:i], "changed", *q[i + 1:]]) for q in (long, short) for i in range(len(q))]
    texts = [f"some words before {e} and some behind" for e in edits] + [
        "they said " + " ".join(long[3:17]), "which river flows past the mill and the long road to another place"]
    assert found_questions(spark, texts, [" ".join(long), " ".join(short)]) == [[0]] * len(long) + [[1]] * len(short) + [[0], []]


def test_short_questions_and_questions_of_numbers_are_found(spark):
    questions = ["What comes next: 2, 4, 8, 16, 32, 64?", "Who wrote Pride and Prejudice?", "Why?"]
    texts = [f"In the quiz they asked this. {q} Nobody had an answer to it." for q in questions] + [
        "What comes next: 3, 5, 9, 17, 33, 65?", "Why?", "Nobody knows who wrote it."]
    assert found_questions(spark, texts, questions) == [[0], [1], [], [], [2], []]


def test_names_are_names_wherever_they_stand(spark):
    pears = "Tom has 5 apples and 3 pears. Tom gives 2 apples to Ann. How many apples does Tom have left?"
    castle = "Which river flows past the old castle near here?"
    texts = [pears.replace("Tom", "Ben"), pears.lower(), pears.upper(), f"Question: {castle}", f"tell me, {castle.lower()}",
             "Ben has a garden. Ben gives a party."]
    assert found_questions(spark, texts, [pears, castle]) == [[0], [0], [0], [1], [1], []]
    docs = spark.createDataFrame([(1, texts[0])], "doc_id long, text string")
    assert contaminated(docs, spark.createDataFrame([(1, pears)], "item_id long, text string")).first().coverage == 1


def test_secret_scan(spark, odd_docs):
    # made-up credentials and harmless strings for this test
    secret, checksum = "c0ffee12" * 5, "0123456789abcdef" * 4
    texts = [f'set token = "{secret}" first', f"sha256:{checksum} of the file", "card number: 4929123412341234", "plain words only"]
    docs = spark.createDataFrame([(100 + i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    words = tokenizer_path("piece_bpe_32k.model")
    found = {r.doc_id: [r.text[f.start:f.stop] for f in r.findings] for r in find_secrets(docs, words).collect()}
    assert found == {100: [secret], 101: [], 102: [], 103: []}
    clean = {r.doc_id: (r.text, r.n_chars) for r in without_secrets(docs, words).collect()}
    assert clean[100] == ('set token = "<secret>" first', 28) and clean[103] == ("plain words only", 5)
    assert all(not r.findings for r in find_secrets(odd_docs, words).collect())
    labelled = spark.createDataFrame([(f"id {checksum}", True), (None, True)], "text string, secret boolean")
    assert all(len(r.findings) == (r.doc_id < 103) for r in find_secrets(docs, words, labelled).collect())
    assert find_secrets(docs, words, labelled.limit(0)).filter("size(findings) > 0").count() == 0


def test_license_scan(spark, odd_docs):
    texts = ["LICENSED under the Apache license, version 2.0! And: Released under the MIT License.",
             "Permission is hereby granted, free of any charge, to any person getting a copy of this software and associated "
             "documentation files (the 'Software'), to deal in the Software without restriction", "under the license of the garden"]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = find_licenses(docs).collect()
    assert [[n.license for n in r.licenses] for r in rows] == [["Apache-2.0", "MIT"], ["MIT"], []]
    first = rows[0].licenses[0]
    assert rows[0].text[first.start:first.stop] == "LICENSED under the Apache license, version 2.0" and first.coverage == 1
    assert 0.9 < rows[1].licenses[0].coverage < 1
    assert all(not r.licenses for r in find_licenses(odd_docs).collect())
