"""Packed sequences: every token once, no padding, like costs, and the tokenizer's own ids."""

import os
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenscore.llm import packing
from screenscore.llm.queries import tokenizer_file


def _check(lengths, capacity, pieces):
    seen = [np.zeros(n, dtype=int) for n in lengths]
    ends = {}
    for document, start, length, sequence, offset in pieces.tolist():
        assert length > 0 and offset == ends.get(sequence, 0)
        seen[document][start:start + length] += 1
        ends[sequence] = offset + length
    assert all((s == 1).all() for s in seen)
    assert sorted(ends) == list(range(len(ends)))
    assert all(size == capacity or size & (size - 1) == 0 for size in ends.values())
    assert sum(size < capacity for size in ends.values()) <= capacity.bit_length()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.sampled_from([1, 2, 16, 32]))
def test_every_token_lies_in_one_piece_and_nothing_is_padded(lengths, capacity):
    _check(lengths, capacity, packing.assign(np.array(lengths, dtype=np.int64), capacity))


def test_few_documents_are_cut_and_costs_are_alike():
    lengths = np.minimum(np.random.default_rng(3).lognormal(5.5, 1, 3000).astype(int) + 1, 1200)
    pieces = packing.assign(lengths)
    _check(lengths, 2048, pieces)
    assert (np.unique(pieces[:, 0], return_counts=True)[1] > 1).mean() < 0.05
    attention = np.bincount(pieces[:, 3], pieces[:, 2] ** 2)
    in_order = np.bincount(np.cumsum(lengths) // 2048, lengths ** 2)
    assert attention[:lengths.sum() // 2048].std() < in_order.std() / 2


def test_sequences_hold_the_ids_of_the_tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    # Made-up texts: null, empty, one of several sequences, signs beside letters, and special tokens spelled out.
    texts = [None, "", "long words, " * 1500, "It's <|endoftext|>  'quoted'.\n\n  İ'S é.x́ a̸≠", "\x00  b", "same", "same"]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2)
    definition = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_documents(documents, definition).toPandas()
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = found[found.doc_id.isna()] if i == 3 else found[found.doc_id == i]
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        data = b"".join(own.sort_values("start").token_ids)
        assert zlib.crc32(data) == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert (own.doc_tokens == len(ids)).all() and own.length.sum() == len(ids)
    empty = packing.pack_documents(documents.where("false"), definition)
    assert empty.count() == 0
