"""Tests for language identification accuracy on held-out text."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from closeout.llm.corpus import read_table
from closeout.llm.language_id import (
    LanguageFilters,
    _hash_ngrams,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from closeout.llm.queries import language_report
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tests.support.tables import to_keyed_dict, to_tuples, values


@pytest.fixture(scope="module")
def filters(spark):
    rng = Random(0)
    rows = [
        (None, generate_text(rng, 300, lang), lang) for lang in [*SYLLABLES, "en"] * 10
    ]
    noisy_rows = [
        (None, generate_text(rng, 40, "de"), "en"),
        (None, generate_text(rng, 500, "ru"), None),
        (None, "word", "und"),
    ]
    return train_language_filters(
        with_conflicting_columns(
            create_documents_df(
                spark, [*rows, *noisy_rows, (None, None, "fr"), (None, "123", "es")]
            )
        )
    )


def generate_ideographic_texts(num_texts, num_words=240, seed=0):
    """Generate synthetic texts from a Zipf-distributed vocabulary of 50,000 words over 4,000 CJK characters."""
    rng = Random(0)
    alphabet = [chr(0x4E00 + offset) for offset in range(4000)]
    vocabulary = np.array(
        ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(50_000)],
        object,
    )
    weights = 1 / np.arange(10, len(vocabulary) + 10)
    sampled_words = np.random.default_rng(seed).choice(
        vocabulary, (num_texts, num_words), p=weights / weights.sum()
    )
    return [
        "。".join("".join(row[i : i + 12]) for i in range(0, num_words, 12))
        for row in sampled_words
    ]


def test_identifies_short_texts_case_insensitively(spark, filters):
    rng = Random(1)
    rows = [
        (i, generate_text(rng, 3, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ] + [(99, "НИСТ", "ru")]
    assert filters.languages[0] == "en" and sorted(filters.languages) == [
        "de",
        "en",
        "ru",
    ]
    predictions = identify_languages(create_documents_df(spark, rows), filters)
    assert to_keyed_dict(predictions, "doc_id", "lang_pred") == {
        doc_id: lang for doc_id, _, lang in rows
    }


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [(1, None), (2, ""), (3, "12 ... 😀 \0"), (4, "中文")]
    predictions = to_keyed_dict(
        identify_languages(create_documents_df(spark, rows), filters),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions == {1: ("und", 0), 2: ("und", 0), 3: ("und", 0), 4: ("en", 0)}


def test_false_positives_do_not_favour_saturated_bloom_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.85).astype(
        np.uint8
    ) << 3
    saturated_filters = LanguageFilters(
        [*filters.languages, "xx"], filters.planes | noise
    )
    rng = Random(2)
    unknown_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=6)) for _ in range(900)
    )
    prediction = identify_languages(
        create_documents_df(
            spark, [(1, f"{generate_text(rng, 900, 'ru')} {unknown_text}")]
        ),
        saturated_filters,
    ).first()
    assert saturated_filters.false_positive_rates()[3] == pytest.approx(
        0.85**2, abs=0.01
    )
    assert prediction.lang_pred == "ru" and 0.35 < prediction.score < 0.6


def test_identifies_languages_beyond_first_bitmask_byte(spark):
    rng = Random(0)
    alphabets = {
        f"l{i}": [chr(0x4E00 + 5 * i + offset) for offset in range(5)] + [" "]
        for i in range(11)
    }
    rows = [
        (i, "".join(rng.choices(alphabets[lang], k=400)), lang)
        for i, lang in enumerate(list(alphabets) * 2)
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows[11:]),
        train_language_filters(create_documents_df(spark, rows[:11])),
    )
    assert to_keyed_dict(predictions, "doc_id", "lang_pred") == {
        doc_id: lang for doc_id, _, lang in rows[11:]
    }


def test_filter_keeps_known_languages_and_preserves_columns(spark, filters):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected_rows = [rows[i] for i in (0, 1, 5, 6, 7, 10)]
    assert to_multiset(filter_by_language(docs, filters)) == to_multiset(
        with_conflicting_columns(create_documents_df(spark, expected_rows))
    )
    assert values(filter_by_language(docs, filters, wanted=["de"]), "doc_id") == [8]
    assert len(to_tuples(identify_languages(docs, filters))) == len(rows)


@pytest.mark.parametrize("count", [100, 10_000])
def test_keeps_large_alphabet_language_regardless_of_corpus_size(spark, count):
    rng = Random(5)
    clean_rows = [(text, "zh") for text in generate_ideographic_texts(count)] + [
        (generate_text(rng, 100), "en") for _ in range(50)
    ]
    clean_rows += [
        (text, "zh")
        for num_words in (1, 3, 12, 40)
        for text in generate_ideographic_texts(count // 20, num_words, seed=num_words)
    ]
    clean_rows.append((f"{clean_rows[0][0]} {generate_text(rng, 35)}", "zh"))
    # Synthetic noise sampled from the same alphabet.
    noise = "".join(chr(0x4E00 + rng.randrange(4000)) for _ in range(600))
    rows = [*clean_rows, (noise, None), (generate_text(rng, 100, "ru"), None)]
    docs = create_documents_df(spark, [(i, *row) for i, row in enumerate(rows)])
    trained_filters = train_language_filters(docs)
    predictions = identify_languages(
        filter_by_language(docs, trained_filters), trained_filters
    )
    assert to_keyed_dict(predictions, "doc_id", "lang_pred") == {
        i: lang for i, (_, lang) in enumerate(clean_rows)
    }


def test_language_without_frequent_ngrams_is_identified_by_alphabet(spark):
    rows = [(i, text, "zh") for i, text in enumerate(generate_ideographic_texts(10))]
    docs = create_documents_df(spark, [*rows, (10, generate_text(Random(7), 50))])
    trained_filters = train_language_filters(docs, profile_size=10)
    assert trained_filters.coverage.tolist() == [0]
    assert sorted(values(filter_by_language(docs, trained_filters), "doc_id")) == list(
        range(10)
    )


def test_frequently_quoted_language_is_not_misclassified_as_large_alphabet_language(
    spark,
):
    rng = Random(6)
    rows = [
        (f"{text} {generate_text(rng, 25)}", "zh")
        for text in generate_ideographic_texts(400)
    ]
    rows += [(f"{generate_text(rng, 100)} {i * 'q'}", "en") for i in range(50)]
    docs = create_documents_df(spark, [(i, *row) for i, row in enumerate(rows)])
    predictions = identify_languages(docs, train_language_filters(docs))
    assert to_keyed_dict(predictions, "doc_id", "lang_pred") == {
        i: lang for i, (_, lang) in enumerate(rows)
    }


@pytest.mark.parametrize("stretch", [1, 4, 100])
def test_preserves_ngrams_across_chunk_boundaries(stretch):
    texts = pa.array(
        [generate_text(Random(3), 50, "ru").encode(), b"", "İ 😀 naïve".encode(), b"1"]
    )

    def count_ngrams_per_text(batches):
        return Counter(
            pair
            for hashes, counts in batches
            for pair in zip(np.repeat(range(4), counts), hashes)
        )

    assert count_ngrams_per_text(_hash_ngrams(texts, stretch)) == count_ngrams_per_text(
        _hash_ngrams(texts)
    )


def test_long_text_peak_memory_is_under_ten_times_input_size(filters):
    text = generate_text(Random(4), 2000, "de").encode() * 600
    assert measure_peak_memory(lambda: filters._popcounts(pa.array([text]))) < 10 * len(
        text
    )


def test_handles_empty_training_set(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "word"), (2, "?")])
    empty_filters = train_language_filters(empty_df)
    assert to_tuples(identify_languages(empty_df, empty_filters)) == []
    assert sorted(to_tuples(identify_languages(docs, empty_filters))) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert values(filter_by_language(docs, empty_filters), "doc_id") == [1]


def test_held_out_accuracy(spark, generated_dir):
    labels = to_keyed_dict(
        read_table(spark, generated_dir, "documents"), "doc_id", "lang"
    )
    rows = to_tuples(language_report(spark, generated_dir))
    assert {row[:2] for row in rows} == {
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    }
    assert (
        np.mean(
            [lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.99
    )
    assert all(0 <= score <= 1 for *_, score in rows)
