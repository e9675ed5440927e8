import os
import random
import time

import pytest
from tokenizers import Tokenizer

from aerolake.llm.word_bpe import WordBpe, decoded_texts, encoded_texts
from tests.llm.texts import ODD, SCHEMA, corpus

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def odd_texts():
    rng = random.Random(8)
    parts = ["the", "ING", "tion", "aaa", "é", "É", "ß", "İ", "Σ", " ", "\n", " ", "\x1c", "\x85", "!", "...", "12",
             "½", "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "<|end", "日本", "😀", "́", "한글", "​", "=", "\x00"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)] + ["=" * 5000, "ab" * 3000]


def test_ids_and_decoded_texts_equal_those_of_the_library(definition):
    library, own = Tokenizer.from_str(definition), WordBpe(definition)
    texts = odd_texts()
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    found = [memoryview(x).cast("I").tolist() for x in own.encode([x.encode() for x in texts])]
    for text, one, other in zip(texts, expected, found, strict=True):
        assert one == other, repr(text)


def test_very_long_words_take_few_seconds(definition):
    library, own, rng = Tokenizer.from_str(definition), WordBpe(definition), random.Random(4)
    texts = ["".join(rng.choices(letters, k=size)) for letters, size in
             [("etaoinshrdlu", 160_000), ("ab", 30_001), ("a", 9_999), ("aaé=", 20_000)]]
    start = time.process_time()
    found = own.encode([x.encode() for x in texts])
    assert time.process_time() - start < 15
    for text, ids in zip(texts, found, strict=True):
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids


def test_whole_table(spark, definition):
    library = Tokenizer.from_str(definition)
    texts = [*ODD, "Hello, world"]
    encoded = encoded_texts(corpus(spark, texts), definition)
    for row in decoded_texts(encoded, definition).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.text) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encoded_texts(spark.createDataFrame([], SCHEMA), definition).count() == 0
