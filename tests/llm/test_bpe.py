"""Tests for the streaming BPE encoder and decoder, using the `tokenizers` library as the reference."""

import hashlib
import sys
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closeout.errors import CloseoutError
from closeout.llm.bpe import Decoder, Encoder, decode, encode
from closeout.llm.bpe_vocabulary import Vocabulary, load_vocabulary, compute_lookahead
from closeout.llm.corpus import read_table
from closeout.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.samples import (
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
)
from tests.support.tables import create_df, to_tuples

FRAGMENTS = [
    *"' ' 's 't 're 've 'm 'll 'd 'S r e l the The é 中文 😀 12 ½ ... - = <|endoftext|> <|endof text|> <".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u200b",
        "\u0301",
        "\ufffd",
    ],
    *["a" * 150, "=" * 140, " " * 30, "0" * 33],
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / VOCABULARY_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def feed_in_chunks(codec, data, chunk_size):
    return [
        codec.feed(data[i : i + chunk_size], i + chunk_size >= len(data))
        for i in range(0, len(data), chunk_size)
    ]


def test_encoding_is_independent_of_chunk_boundaries(encoder, library):
    rng = Random(0)
    for chunk_size in [1, 2, 3] + [7, 19, 50, 10_000] * 25:
        text = "".join(rng.choices(FRAGMENTS, k=40))
        assert np.concatenate(
            feed_in_chunks(encoder, text, chunk_size)
        ).tolist() == encode_token_ids(library, text), (chunk_size, text)


def test_unicode_pretokenization_matches_reference(encoder, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x20000, 3),
    ]
    code_points += range(0x20000, sys.maxunicode, 199)
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoder.feed(text, last=True).tolist() == encode_token_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "=-*", " \n", "0123456789", "的一是"]
)
def test_encoder_state_stays_bounded_for_long_pretoken(
    encoder, vocabulary, library, alphabet
):
    text = "".join(Random(0).choices(alphabet, k=12_000))
    ids = []
    max_token_length = max(map(len, vocabulary.spellings.values()))
    for offset in range(0, len(text), 1500):
        ids += encoder.feed(text[offset : offset + 1500]).tolist()
        assert len(encoder.held_bytes) < vocabulary.lookahead + max_token_length
        assert len(encoder.held_text) <= 2 * len("<|endoftext|>") + 4
    assert ids + encoder.feed("", last=True).tolist() == encode_token_ids(library, text)


def test_lookahead_accounts_for_chained_merges():
    assert compute_lookahead([]) == 0
    assert compute_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1
    assert compute_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    with pytest.raises(ValueError, match="earlier ones"):
        compute_lookahead([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(6))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = Random(seed)
    ids = {bytes([byte]): byte for byte in range(256)}
    merges = []
    while len(merges) < 6:
        left, right = rng.choices([b"a", b"b", b"c"] * 2 + list(ids)[256:], k=2)
        if left + right not in ids:
            ids[left + right] = len(ids)
            merges.append((left, right))
    small_vocab = Vocabulary(ids, merges, {})
    texts = [
        bytes(letters)
        for length in range(9)
        for letters in product(b"abc", repeat=length)
    ]
    tokens = dict(zip(texts, small_vocab.merge_all(pa.array(texts)).to_pylist()))
    assert all(small_vocab.merge(text) == tokens[text] for text in texts[::7])
    for text, prefix_length in product(texts[-(3**8) :: 5], range(8)):
        end_offsets = np.cumsum(
            [
                len(small_vocab.spellings[token])
                for token in tokens[text[:prefix_length]]
            ]
        )
        num_stable = np.count_nonzero(
            end_offsets + small_vocab.lookahead <= prefix_length
        )
        assert tokens[text][:num_stable] == tokens[text[:prefix_length]][:num_stable]


def test_incremental_decoding_of_random_ids_matches_reference(vocabulary, library):
    rng, decoder = Random(0), Decoder(vocabulary)
    candidate_ids = [
        *vocabulary.byte_ids[0x7E:].tolist(),
        *encode_token_ids(library, "😀中é<|endoftext|>") * 9,
        60_000,
    ]
    for chunk_size in [1, 2, 5] * 30:
        ids = rng.choices(candidate_ids, k=30)
        assert "".join(
            feed_in_chunks(decoder, np.array(ids), chunk_size)
        ) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trips_edge_case_documents(spark, vocabulary, library, rows):
    encoded = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "ids", encode("text", vocabulary, chunk=30_000)
    )
    actual = encoded.select("doc_id", "ids", decode("ids", vocabulary, chunk=999))
    assert to_multiset(actual) == to_multiset(
        [
            (doc_id, encode_token_ids(library, text), text or "")
            for doc_id, text, *_ in rows
        ]
    )


def test_handles_malformed_input(spark, vocabulary, library):
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    )
    assert to_tuples(ids_df.select(decode("ids", vocabulary))) == [
        ("",),
        ("",),
        ("ab",),
    ]
    invalid_utf8 = F.unhex(F.lit("61FF62")).cast("string")
    assert spark.range(1).select(encode(invalid_utf8, vocabulary)).first()[
        0
    ] == encode_token_ids(library, "a\ufffdb")


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(CloseoutError, match="byte-level"):
        load_vocabulary(tokenizer_dir / "word_bpe_49k.json")


def compute_expected_digests(tokenizer, rows):
    expected = []
    for doc_id, text, *_ in rows:
        ids = encode_token_ids(tokenizer, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    return expected


def test_report_digests_match_reference(spark, data_root, library):
    data_dir = str(data_root / "sf0.001")
    expected = compute_expected_digests(
        library, to_tuples(read_table(spark, data_dir, "documents"))
    )
    assert to_multiset(token_round_trip(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_report_handles_edge_cases_in_single_udf_pass(spark, tmp_path, library, rows):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = token_round_trip(spark, str(tmp_path))
    assert (
        report._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert to_multiset(report) == to_multiset(compute_expected_digests(library, rows))
