"""Secrets in texts: strings that a random forest tells from harmless ones.

Candidates are long runs of letters, digits and a few marks with a digit among them, and whole values, of
any length and characters, that are assigned to a credential word or follow the user's name in a URL.  Most
such strings are no secrets: checksums, identifiers, numbers, parts of paths.  The forest looks at length,
character transitions, how much of the string dictionary words cover, whether it is part of a path, and the
words around it.  It learns from labelled findings; without a table of them, from examples of the usual kinds.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import with_text_columns
from netlens.llm.encoding import tokenizer_path

SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=~-]{{{SHORTEST},}}")
#: Characters on either side of a candidate in which neighbouring words are looked for.
AROUND = 40
CREDENTIAL = re.compile(r"secret|token|passw|pwd|passphrase|api.?key|access.?key|private.?key|credential|auth(?![a-z])|bearer", re.I)
#: A credential word, = or :, and its value, in quotes or up to a blank.
VALUE = re.compile(rf"""(?:{CREDENTIAL.pattern})[\w.-]{{0,40}}["'`]?[ \t]{{0,8}}(?::=|=>|[=:])[ \t]{{0,8}}"""
                   r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|["'`]?([^\s"'`]\S*))""", re.I)
#: The password of a URL that names a user, and what stands before it.
LOGIN = re.compile(r"://[^\s:/@]{0,100}:([^\s/@]+)@")
LOGIN_NAME = re.compile(r"://[^\s:/@]*:$")
HARMLESS = re.compile(r"(?<![a-z])(sha\d*|md5|checksum|digest|commit|revision|hash|uuid|guid|etag|version|build"
                      r"|card|order)(?![a-z])", re.I)
ASSIGNED = re.compile(r"""[=:]\s*["'`]?$""")
TREES, DEPTH, FEATURES_TRIED = 40, 8, 4
#: Labelled findings that the forest learns from at most, chosen by a hash of their text.
LEARNED = 20_000
THRESHOLD = 0.5
REPLACEMENT = "<secret>"
FINDINGS = "findings array<struct<start: int, stop: int, probability: double>>"


@lru_cache(maxsize=1)
def dictionary(path: str) -> ahocorasick.Automaton:
    """Finds the vocabulary's whole words of four letters or more."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    words = ahocorasick.Automaton()
    for i in range(model.get_piece_size()):
        word = model.id_to_piece(i).lower()
        if word[:1] == "▁" and len(word) > 4 and word[1:].isalpha():
            words.add_word(word[1:], len(word) - 1)
    words.make_automaton()
    return words


def features(text: str, start: int, stop: int, words: ahocorasick.Automaton) -> list[float]:
    """What the forest knows of the candidate ``text[start:stop]``."""
    found, before, after = text[start:stop], text[max(0, start - AROUND):start], text[stop:stop + AROUND]
    size = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "m" for c in found]
    covered = set()
    for end, length in words.iter(found.lower()):
        covered.update(range(end - length + 1, end + 1))
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(found).values())
    return [
        size, entropy, kinds.count("d") / size, kinds.count("u") / size, kinds.count("m") / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size, len(covered) / size,
        found.count("/") + before[-1:].count("/") + after[:1].count("/") + before[-1:].count("."), found.count("-"),
        bool(CREDENTIAL.search(before)), bool(HARMLESS.search(before) or HARMLESS.search(after)),
        bool(ASSIGNED.search(before)), after[:1] == "@" and bool(LOGIN_NAME.search(text[max(0, start - 104):start])),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Where candidates start and stop: assigned values, then long runs, which may lie inside of values."""
    values = []
    for m in VALUE.finditer(text) if "=" in text or ":" in text else ():
        start, stop = m.span(m.lastindex)
        if m.lastindex == 4:  # without quotes, what closes the sentence or bracket is not part of it
            stop = start + len(m[4].rstrip(".,;:)]}>\"'`")) or stop
        if stop > start:
            values.append((start, stop))
    if "://" in text:
        values = [m.span(1) for m in LOGIN.finditer(text)] + values
    if not any(len(w) >= SHORTEST and not w.isalpha() and CANDIDATE.search(w) for w in text.split()):
        return values
    runs = [m.span() for m in CANDIDATE.finditer(text) if any(map(str.isdigit, m[0]))]
    return list(dict.fromkeys(values + runs))


def example_findings(words: str) -> pd.DataFrame:
    """(text, secret) examples, made up by rule: random strings in contexts where they are secrets or not.

    Where no credential word stands nearby, hexadecimal strings are identifiers and checksums, not secrets.
    """
    draw, known = random.Random(7), sorted(dictionary(words).keys())
    hexes, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    secret = ['token = "{}"', "password: {}", "api_key={}", "export SECRET_KEY='{}'", "Authorization: Bearer {}",
              'client_secret = "{}"', "TOKEN = \"{}\"!!", "aws_secret_access_key = {}", '"private_key": "{}"']
    harmless = ["commit {}", "sha256:{}", "md5 checksum {}", "see https://example.org/files/{}", "/var/cache/build/{}",
                "uuid {}", "etag: {}", "revision = {}", "build id {} of version 2"]
    assigned = ['password = "{}"', "password: {}", "DB_PASSWORD={}", "secret: '{}'", '"passwd": "{}",', "the token: {} and"]
    plain = ("required optional string none null true false your_password changes expired invalid missing the a is not "
             "hidden always never number text value field unknown default disabled enabled see below one for each user "
             "get_token() os.environ ${{TOKEN}} <token> {{token}} request.password self.token str int 8 12 3600").split()
    syllables, marks = "tro ub dor hun ter mon key dra gon sun lit bra vek zim pol qua rix".split(), "&!@$%#?*^"
    login = ["postgres://{}:{}@db:5432/main", "https://{}:{}@example.org/path", "amqp://{}:{}@queue", "url = 'mysql://{}:{}@127.0.0.1/x'"]
    rows = []
    for _ in range(60):
        for context in login:
            user, word = draw.choice(known), draw.choice(["password", "pass", "secret", "xxxx", "****", "$PASSWORD", "<password>", "5432"])
            strong = "".join(draw.choices(mixed + "&!$%*", k=draw.randrange(8, 24))) + str(draw.randrange(10))
            rows += [(context.format(user, strong), True), (context.format(user, word), False)]
        for _ in range(4):
            one, other, digits = draw.choice(known), draw.choice(known), "".join(draw.choices(hexes, k=draw.choice([32, 40, 64])))
            parted = "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:32]))
            rows += [(f"{one} {digits} {other}", False), (f"{one} {parted} {other}", False),
                     (f"password: {one}{draw.choice(["'s", "'t", "?", "!", "...", "-" + other, "/" + other, ""])} {other}", False), (f"{one} token: {other.capitalize()}, {one}", False)]
        rows.append((f"{one} with {''.join(draw.choices(mixed, k=draw.choice([20, 32, 40])))}", True))
        for context in assigned:
            word = "".join(draw.choices(syllables, k=draw.choice([2, 3]))).capitalize()
            chosen = draw.choice([
                "".join(draw.choices(mixed + marks, k=draw.randrange(8, 24))), "".join(draw.choices(mixed[:52], k=draw.randrange(10, 24))),
                word.replace("o", "0").replace("e", "3") + draw.choice(marks) + str(draw.randrange(100)),
                word + str(draw.randrange(10000)) + draw.choice(["", *marks])])
            rows += [(context.format(chosen), True), (context.format(draw.choice(plain)), False)]
        for context in secret:
            letters = draw.choice([hexes, hexes.upper(), mixed, mixed + "+/_-"])
            rows.append((context.format("".join(draw.choices(letters, k=draw.choice([20, 32, 40, 64])))), True))
        for context in harmless:
            rows.append((context.format("".join(draw.choices(hexes, k=draw.choice([32, 40, 64])))), False))
        number = "".join(draw.choices("0123456789", k=draw.choice([16, 19, 20])))
        rows += [(f"the {number} on", False), (f"order = {number}", False), (f"card number: {number}", False),
                 (f"set the token in application_settings_{number[:3]} first", False)]
    return pd.DataFrame(rows, columns=["text", "secret"])


def _grow(x: np.ndarray, y: np.ndarray, draw: np.random.Generator, depth: int):
    """A leaf (share of secrets) or (feature, limit, tree up to it, tree above it)."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for feature in draw.choice(x.shape[1], min(FEATURES_TRIED, x.shape[1]), replace=False):
        values = np.unique(x[:, feature])
        for limit in np.unique(np.quantile((values[1:] + values[:-1]) / 2, np.linspace(0, 1, 9))) if len(values) > 1 else []:
            low = x[:, feature] <= limit
            if low.all() or not low.any():
                continue
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0]:
                best = impurity, feature, limit, low
    if best is None:
        return float(y.mean())
    _, feature, limit, low = best
    return feature, limit, _grow(x[low], y[low], draw, depth - 1), _grow(x[~low], y[~low], draw, depth - 1)


def _share(tree, row: list[float]) -> float:
    while not isinstance(tree, float):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def learn_forest(labelled: pd.DataFrame, words: str) -> list:
    """Trees grown on samples of ``labelled`` (text with one finding, secret); empty without findings."""
    known = dictionary(words)
    spans = [(text, *max(found, key=lambda s: s[1] - s[0]), secret)
             for text, secret in zip(labelled["text"], labelled["secret"], strict=True) if (found := candidates(text or ""))]
    if not spans:
        return []
    x = np.array([features(text, a, b, known) for text, a, b, _ in spans], float)
    y = np.array([secret for *_, secret in spans], float)
    draw = np.random.default_rng(7)
    picks = [draw.integers(0, len(y), len(y)) for _ in range(TREES)]
    return [_grow(x[p], y[p], draw, DEPTH) for p in picks]


def find_secrets(docs: DataFrame, words: str, labelled: DataFrame | None = None, keep: list[str] | None = None,
                 redact: bool = False) -> DataFrame:
    """``docs`` with ``findings``: where secrets start and stop in ``text``, and their probability.

    ``labelled`` (text, secret) holds texts around one finding each; up to LEARNED of them are used.  A
    null or empty text has no findings.  With ``redact`` there is also ``redacted``, the text with a
    placeholder for each secret (null stays null).
    """
    if labelled is None:
        examples = example_findings(words)
    else:
        examples = labelled.select("text", "secret").dropna().orderBy(F.xxhash64("text"), "text").limit(LEARNED).toPandas()
    forest = learn_forest(examples, words)

    def make():
        known = dictionary(words)

        def scan(text):
            found, taken = [], bytearray(len(text) if forest else 0)
            for start, stop in candidates(text) if forest else []:
                if any(taken[start:stop]):
                    continue
                row = features(text, start, stop, known)
                if (probability := sum(_share(tree, row) for tree in forest) / len(forest)) > THRESHOLD:
                    found.append({"start": start, "stop": stop, "probability": probability})
                    taken[start:stop] = b"\1" * (stop - start)
            return sorted(found, key=lambda f: f["start"])

        def compute(texts, originals=()):
            findings = [scan(text) for text in texts]
            return [findings, [hidden(t, f) for t, f in zip(originals, findings, strict=True)]] if redact else [findings]

        return compute

    return with_text_columns(docs, make, FINDINGS + ", redacted string" * redact, keep, also=("text",) * redact)


def hidden(text: str | None, findings: list[dict]) -> str | None:
    for found in reversed(findings):
        text = text[:found["start"]] + REPLACEMENT + text[found["stop"]:]
    return text


def without_secrets(docs: DataFrame, words: str) -> DataFrame:
    """``docs`` with secrets in ``text`` replaced by a placeholder, and ``n_chars`` counted anew there."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    clean = find_secrets(whole, words, keep=["row"], redact=True)
    changed = F.size("findings") > 0
    new = {"text": F.col("redacted"), "n_chars": F.when(changed, F.length("redacted")).otherwise(F.col("row.n_chars"))}
    return clean.select(*[new.get(c, F.col(f"row.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes])


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in the documents, one row each."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"),
                         keep=["doc_id"])
    return found.select("doc_id", F.explode("findings").alias("finding")).select("doc_id", "finding.*")
