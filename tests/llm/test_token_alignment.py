"""Token groups and links against a plain version that compares all tokens of a text."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from aerolake.llm import token_alignment as alignment
from aerolake.llm.queries import aligned_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def intervals(spelled):
    ends = np.cumsum([len(x) for x in spelled]).tolist()
    return list(zip([0, *ends], ends))


def plain_texts(texts):
    """Groups and id pairs of each text, token by token with the public tokenizers."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    characters = alignment.byte_characters()
    for text in texts:
        whole = f" {text}".encode() if text else b""
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
        bytes_a = [bytes(characters[x] for x in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = intervals(bytes_a), intervals(bytes_b)
        shared = sorted({end for _, end in at_a} & {end for _, end in at_b})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, x in zip(ids, at) if start < x[1] <= end)
                                   for ids, at in ((ids_a, at_a), (ids_b, at_b))))
            start = end
        pairs = [(i, j) for i, x in zip(ids_a, at_a) for j, y in zip(ids_b, at_b) if x[0] < y[1] and y[0] < x[1]]
        yield len(ids_a), len(ids_b), groups, pairs


def plain_result(texts):
    found = list(plain_texts(texts))
    count = Counter(pair for *_, pairs in found for pair in pairs)
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    return [(n_a, n_b, len(groups), len(pairs), sum(count[x] == highest[x[1]] for x in pairs), sum(count[x] for x in pairs),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, pairs in found]


TEXTS = ["Tokenizers disagree about naïve words.", "Tokenizers agree", "", None, "<|endoftext|> and <s> are plain text",
         "  two  spaces\n\nand\tlines ", "日本語のテキスト 🙂🙂", "ﬁne ligature", "Tokenizers agree", "x", " ", "don't stop\r\n", "\0 nul"]


@pytest.mark.parametrize("common", [2**20, 0, 40])
def test_matches_plain_version(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    rows = [(at if at != 8 else 1, text, "en") for at, text in enumerate(TEXTS)] + [(None, "Tokenizers", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, aligned_tokens(spark, str(tmp_path)).collect()), key=repr)
    assert found == sorted(((doc_id, *own) for (doc_id, *_), own in
                            zip(rows, plain_result([x[1] for x in rows]), strict=True)), key=repr)


def test_empty_table_long_words_and_invalid_bytes(spark, tmp_path):
    docs = spark.createDataFrame([(1, "x" * 1_000_000 + " end", b"ok \xff")], "doc_id long, text string, raw binary")
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_tokens(spark, str(tmp_path)).collect() == []
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file, \
            open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as model:
        files = file.read(), model.read()
    long = alignment.aligned_texts(docs, *files).first()
    assert sum(long.sizes_a) == len(long.ids_a) > 10_000 and sum(long.sizes_b) == len(long.ids_b)
    invalid = docs.selectExpr("doc_id", "cast(raw as string) as text")
    assert alignment.aligned_texts(invalid, *files).first().ids_a == []


def test_groups_of_uneven_tokens():
    group_a, group_b, link_a, link_b = alignment.groups_and_links(np.array([2, 3, 1, 1]), np.array([2, 1, 3, 1]))
    assert group_a.tolist() == [0, 1, 1, 2] and group_b.tolist() == [0, 1, 1, 2]
    assert list(zip(link_a.tolist(), link_b.tolist())) == [(0, 0), (1, 1), (1, 2), (2, 2), (3, 3)]
