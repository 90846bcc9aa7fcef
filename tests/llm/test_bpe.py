"""BPE encoding against the tokenizers library, and decoding as a round trip."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from eventwide.llm.bpe import BytePairCodec, encode_texts, round_trip_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Characters for made-up odd texts: white space, digits, accents, control and recent characters.
LETTERS = "aehnrst iTS ..,'12\n\t \x1c\x85àç漢😀<|>₝՘"


def odd_texts():
    rng = random.Random(11)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(80))) for _ in range(2000)]
    return [*texts, "", "a" * 4001, "ing" * 2000, " " * 999, "=-" * 500, "<|endoftext|>a<|endoftext|>", "\x00"]


def test_encoding_equals_the_library():
    with open(PATH, encoding="utf-8") as f:
        codec = BytePairCodec(f.read())
    library = Tokenizer.from_file(PATH)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == text


def test_table_of_texts(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(i, t, 7) for i, t in enumerate([*odd_texts()[:50], None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    got = encode_texts(docs, PATH)
    assert got.columns == ["doc_id", "text", "token_ids"]
    assert {r.doc_id: r.token_ids for r in got.collect()} == ids
    for r in round_trip_digests(docs, PATH).collect():
        text = rows[r.doc_id][1] or ""
        joined = ",".join(map(str, ids[r.doc_id]))
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("make", [encode_texts, round_trip_digests])
def test_empty_table(spark, make):
    assert make(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
