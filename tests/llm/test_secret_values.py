"""Values assigned to credential words; all credentials here are made up for the test."""

from netlens.llm.encoding import tokenizer_path
from netlens.llm.secret_scan import find_secrets


def test_whole_values_behind_credential_words_are_hidden(spark):
    texts = ['password = "Tr0ub4dor&3"', "DB_PASSWORD=kXvQpLmZrTwBnHsY", "api_key: aG7$kk29!xQ0@pLw83&zzT1v9Qm rest",
             "password: required", "the token: string", "secret = none"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = find_secrets(docs, tokenizer_path("piece_bpe_32k.model"), redact=True).orderBy("doc_id").collect()
    assert [r.redacted for r in rows] == ['password = "<secret>"', "DB_PASSWORD=<secret>", "api_key: <secret> rest", *texts[3:]]
