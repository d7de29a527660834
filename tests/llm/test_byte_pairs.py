"""Token ids against the tokenizers library, and exact round trips."""

import os

from tokenizers import Tokenizer

from promolens.llm.byte_pairs import tokenizer_functions

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "  two  spaces\n\n tabs\t\x1c\x85\xa0x", "It's 42ème año, naïve 中文 😀é", "<|endoftext|> a<|endoftext|>", "a" * 5000, "\x00�"]


def test_ids_and_round_trip(spark, sf001):
    encode, decode = tokenizer_functions(spark, FILE)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(spark.createDataFrame([(t,) for t in TEXTS], "text string"))
    tokenizer = Tokenizer.from_file(FILE)
    rows = docs.withColumn("ids", encode("text")).withColumn("back", decode("ids")).collect()
    assert len(rows) > len(TEXTS)
    for r in rows:
        assert list(r.ids) == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")
    assert docs.limit(0).select(decode(encode("text"))).count() == 0
