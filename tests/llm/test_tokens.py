"""Tests for tokenization, sequence packing and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parlane.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from parlane.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_blocks,
    read_token_files,
    write_token_files,
)
from parlane.llm.tokens import Encoder, Vocabulary, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def loaded(name):
    vocabulary = Vocabulary.load(tokenizer_path(name), end_id=1)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return vocabulary, Encoder(vocabulary), reference_tokenizer


def expected_token_ids(name, text):
    return (*loaded(name)[2].encode(text or "", add_special_tokens=False).ids, 1)


def unpack_token_ids(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("   \n\t'sStd1.!éΣ漢́ \u0085 　᠎﻿\x1c\x00") | st.text(), min_size=1
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(name, texts):
    ids, offsets = loaded(name)[1](pa.array(texts))
    assert [tuple(ids[start:end]) for start, end in pairwise(offsets)] == [
        expected_token_ids(name, text) for text in texts
    ]


def test_encoder_does_not_split_text_with_prepend_normalizer():
    vocabulary = loaded(BYTES)[0]
    definition = json.dumps(
        json.loads(vocabulary.definition)
        | {"normalizer": {"type": "Prepend", "prepend": "_"}}
    )
    ids, _ = Encoder(replace(vocabulary, definition=definition))(
        pa.array(["two words"])
    )
    assert ids.tolist() == [*Tokenizer.from_str(definition).encode("two words").ids, 1]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_chunks_are_contiguous_and_reconstruct_every_document(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(i % 40, i % 40 * 9)) for i in range(300)),
    ]
    chunks_df = pack_documents(
        create_documents_df(spark, rows), loaded(WORDS)[0], length=256
    )
    position, documents = 0, []
    for chunk in sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ):
        assert (chunk.sequence_id, chunk.offset) == divmod(
            position, 256
        ) and 0 < chunk.length <= 256 - chunk.offset
        doc_id, prefix_ids = documents.pop()[:2] if chunk.start else (chunk.doc_id, ())
        assert (doc_id, len(prefix_ids)) == (chunk.doc_id, chunk.start)
        documents.append(
            (
                doc_id,
                prefix_ids + unpack_token_ids(chunk.ids),
                chunk.doc_tokens,
                chunk.curve_key,
            )
        )
        position += chunk.length
    assert Counter(doc[:2] for doc in documents) == Counter(
        (doc_id, expected_token_ids(WORDS, text)) for doc_id, text in rows
    )
    assert all(len(ids) == token_count for _, ids, token_count, _ in documents)
    assert all(prev[3] <= curr[3] for prev, curr in pairwise(documents))


def test_hilbert_ordering_groups_documents_by_topic(spark):
    topics = [
        "cat dog bird fish horse",
        "bond yield price rate par",
        "red tan blue pink grey",
        "run walk swim fly hop",
    ]
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(topics[i % 4].split(), 200))) for i in range(200)]
    chunks_df = (
        pack_documents(create_documents_df(spark, rows), loaded(WORDS)[0])
        .filter("start = 0")
        .sort("sequence_id", "offset")
    )
    assert (
        np.mean(
            [
                prev.doc_id % 4 == curr.doc_id % 4
                for prev, curr in pairwise(chunks_df.collect())
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    ("n_words", "last"), [(10, (320, 320, 1, 9, 9, 9, 9, 9)), (11, (320, 320, 320, 1))]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, last):
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, "a " * n_words)]), loaded(WORDS)[0], length=8
    )
    sequences = sorted(assemble_sequences(chunks_df, pad_id=9, length=8).collect())
    assert [unpack_token_ids(row.ids) for row in sequences] == [(320,) * 8, last]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24])
    )
)
def test_rank_encoding_round_trips(ranks):
    assert (
        decode_ranks(encode_ranks(np.array(ranks, np.uint32)), len(ranks)).tolist()
        == ranks
    )


def test_control_bytes_precede_data_bytes():
    assert (
        encode_ranks(np.array([1, 256, 2**16, 2**24])).hex()
        == "e4" + "01" + "0001" + "000001" + "00000001"
    )


def test_token_files_round_trip_documents_in_id_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i * 7 % 300, generate_text(i)) for i in range(300))]
    output_dir = tmp_path / "token files"
    docs_df = create_documents_df(spark, rows)
    vocabulary = loaded(BYTES)[0]
    manifest = (
        write_token_files(docs_df, vocabulary, str(output_dir)).sort("start").collect()
    )
    actual = read_token_files(spark, str(output_dir)).sort("start").collect()
    expected = Counter(
        (doc_id, expected_token_ids(BYTES, text)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert [(output_dir / row.file).stat().st_size for row in manifest] == [
        row.n_bytes for row in manifest
    ]

    token_counts = Counter(
        token for row in actual for token in unpack_token_ids(row.ids)
    )
    ids_by_frequency = sorted(
        range(vocabulary.size), key=lambda token: -token_counts[token]
    )
    assert unpack_token_ids((output_dir / "ranks.u32").read_bytes()) == tuple(
        ids_by_frequency
    )
    assert len(manifest) > 1 and sum(row.n_bytes for row in manifest) < 1.6 * sum(
        token_counts.values()
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, vocabulary, str(output_dir))

    # Simulate a truncated file by dropping the last byte.
    (output_dir / "short.svb").write_bytes(
        (output_dir / manifest[0].file).read_bytes()[:-1]
    )
    with pytest.raises(OSError, match="damaged"):
        list(read_blocks(str(output_dir), "short.svb"))
