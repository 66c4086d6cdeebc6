"""Precision and recall of the secret scan; every sentence, identifier and credential here is made up for the test."""

import random
import string

from netlens.llm.encoding import tokenizer_path
from netlens.llm.secret_scan import find_secrets

SECRETS = ["My {word} server has password={strong} set", "DATABASE_URL=postgres://admin:{strong}@db.example.org:5432/shop",
           "connect with mongodb+srv://reader:{strong}@cluster.example.net/test", 'config.api_key = "{mixed}"',
           "curl -H 'Authorization: Bearer {mixed}' https://example.org", "The client secret is {mixed} for staging",
           "AUTH_TOKEN: {hex}", "pwd: {strong}", '{{"access_token": "{mixed}", "expires": 3600}}', "github token {mixed} was leaked"]
HARMLESS = ["request {uuid} done", "file {hex} was read", "The {word} object {hex} could not be found in the {word}",
            "trace {uuid} took 20 ms", "Password: {Word} {word} {word} and {word}", "The password: {word}, {word} or {word}.",
            "secret = {word}", "see https://example.org/a/{hex}/{word}.html", "mirror of https://example.org:8080/{word}@{word}",
            "Token: {Word}'s {word}", "parcel {digits} has arrived", "postgres://user:password@localhost/{word}",
            "layer {hex} pulled", "It says API key: {word}-{word} {word}", "call {word}_{word}_{word}_{digits} first"]
WORDS = ("garden window travel morning river history people market school music winter letter bridge forest doctor kitchen "
         "island summer village teacher mountain picture question answer problem village dinner office simple careful").split()


def fill(context: str, draw: random.Random) -> str:
    mixed, marks = string.ascii_letters + string.digits, "!#$%&*?"
    hexes = "".join(draw.choices("0123456789abcdef", k=32))
    values = {"mixed": "".join(draw.choices(mixed, k=draw.randrange(24, 48))), "hex": hexes + hexes[:8] * draw.randrange(2),
              "uuid": "-".join((hexes[:8], hexes[8:12], hexes[12:16], hexes[16:20], hexes[20:])),
              "digits": "".join(draw.choices(string.digits, k=18)),
              "strong": "".join(draw.choices(mixed, k=draw.randrange(7, 15))) + draw.choice(marks) + str(draw.randrange(100))}
    parts = context.replace("{Word}", "{word:T}").split("{word")
    words = [draw.choice(WORDS).capitalize() if part.startswith(":T}") else draw.choice(WORDS) for part in parts[1:]]
    return (parts[0] + "".join(w + p.split("}", 1)[1] for w, p in zip(words, parts[1:], strict=True))).format(**values)


def test_precision_and_recall(spark):
    draw = random.Random(23)
    rows = [(fill(c, draw), secret) for contexts, secret in ((SECRETS, True), (HARMLESS, False)) for c in contexts for _ in range(40)]
    docs = spark.createDataFrame(rows, "text string, secret boolean")
    found = find_secrets(docs, tokenizer_path("piece_bpe_32k.model")).selectExpr("text", "secret", "size(findings) > 0 as found").collect()
    hits = sum(r.found and r.secret for r in found)
    wrong = [r.text for r in found if r.found != r.secret]
    assert hits >= 0.9 * sum(r.found for r in found) and hits >= 0.9 * sum(r.secret for r in found), wrong[::10]
