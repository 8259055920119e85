"""Small test corpora. All text is synthetic."""

import tracemalloc
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.support.tables import create_df, to_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er an ing ed ly ou the sh wh".split(),
    "de": "sch ung keit ü ß ge ver tz ein ä".split(),
    "ru": "ов ни ст ра ко ть же ый на по".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    block shard slot key size rank count start fingerprint component_id member leader label features host path
    overlap found findings score lang_pred signature kept removed n_words quality probability prediction rule
    _overlap0 _language0 _id0 _digest0 _COPY0 _key0 _part0 token_ids segment digest
""".split()


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random words in a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words)) + "."


def make_edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    rng = Random(1)
    first, second, third = (generate_text(rng, 40) for _ in range(3))
    return [
        (1, first, "en", "a", len(first)),
        (1, first, "en", "a", len(first)),
        (2, None, "en", None, None),
        (3, "", None, "a", 0),
        (4, " \t\n", "en", "b", 3),
        (5, second, None, None, None),
        (5, third, "en", "b", len(third)),
        (None, second, "en", "b", len(second)),
        (None, None, None, None, None),
        (-7, "\x00 naïve 😀 İ \r\n", "de", "a", 14),
        (8, generate_text(rng, 40_000, "de") + " " + first, "de", "c", None),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame. Rows may omit trailing columns."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    """Add columns whose names could collide with those used by the operators."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def measure_peak_memory(func) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def to_multiset(rows) -> Counter:
    """Return a multiset for order-insensitive comparison, using `repr` because rows may contain lists."""
    return Counter(map(repr, rows if isinstance(rows, list) else to_tuples(rows)))
