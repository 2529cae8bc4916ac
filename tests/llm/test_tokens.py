"""Token ids against the public tokenizer libraries, and exact round trips."""

import os
import random
import zlib
from array import array

import pytest

from screenscore.llm.byte_bpe import PATTERN, ByteBpe, encode_and_decode, parse_ranks
from screenscore.llm.token_files import read_token_files, write_token_files


def _vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def _texts():
    rng = random.Random(6)
    odd = ["", " ", "\n\n  \n", "a" * 3000, "ab" * 700, " " * 2000, "Zoë's naïve café — 漢字かな交じり文", "🙂👩‍👩‍👧 ​﻿",
           "<|endoftext|> x", "I'll don't  we've\t\tit's", "x　y\x85z\x1cw", "é" * 500, "1234567890" * 90, "=" * 1111 + "\r\n"]
    letters = "aàbcdefgh  \n'12ß漢.,!-\t "
    return odd + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(150)]


def test_tree_reduction_encodes_like_the_public_library():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = parse_ranks(_vocabulary("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = ByteBpe(ranks)
    for text in _texts():
        ids = memoryview(coder.encode(text)).cast("i").tolist()
        assert ids == library.encode_ordinary(text), repr(text[:50])
        assert coder.decode(ids) == text.encode()


def test_encoding_keeps_other_columns_and_rows(spark):
    rows = [(1, "two words", "old"), (1, "two words", "old"), (None, None, None), (3, "", "x")]
    found = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), _vocabulary("byte_bpe_50k.tiktoken"))
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert [(r["doc_id"], bytes(r["decoded"]), len(r["token_ids"])) for r in found.collect()] == [
        (1, b"two words", 8), (1, b"two words", 8), (None, b"", 0), (3, b"", 0)]


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    definition = _vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = [(7 * k, t, k) for k, t in enumerate(_texts())] + [(3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    write_token_files(docs, definition, f"{tmp_path}/tokens")
    want, start = [], 0
    for number, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((number, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{tmp_path}/tokens").collect())) == want


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, _vocabulary("byte_bpe_50k.json"), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
    assert encode_and_decode(none, _vocabulary("byte_bpe_50k.tiktoken")).count() == 0
