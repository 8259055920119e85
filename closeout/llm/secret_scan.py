"""Detect and redact credentials, using a random forest to filter out false positives.

Broad regexes match *candidates*: long tokens, values assigned to a name like "password",
passwords in URLs, and private keys. Most are harmless, such as checksums, identifiers and
placeholders. The forest classifies each candidate by its length, character class transitions,
dictionary word coverage, the document's path and the surrounding words.
The dictionary and the context word weights are learned from the same labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.llm.corpus import training_sample
from closeout.llm.forest import Forest, train_forest
from closeout.llm.texts import blockwise_udf, to_list_array, to_struct_array, utf8

# Maximum number of labelled findings used to train the forest.
MAX_FINDINGS = 50_000

THRESHOLD = 0.5
REDACTION = b"[SECRET]"

# Patterns for the prefix of an assigned value and for literal or escaped whitespace between private key lines.
_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth)(?:_[A-Za-z0-9_]{1,16})?"
    r"""["']?[ \t]*(?::=|=>|[:=])[ \t]*["']?"""
)
_KEY_WHITESPACE_PATTERN = r"(?:[ \t\r\n]|\\[trn])"

# Each alternative's named group gives the candidate kind. The syntax behaves the same in RE2 and Python.
CANDIDATE_PATTERN = "|".join(
    [
        rf"(?:{_ASSIGNMENT_PATTERN})?(?P<private_key>-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----"
        rf"(?:{_KEY_WHITESPACE_PATTERN}*[A-Za-z0-9+/]{{16,}}=*)+"
        r"(?:[A-Za-z0-9+/= \t\r\n\\]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?)",
        r"://[^\x00-\x20/:@]{0,64}:(?P<url_password>[^\x00-\x20/@]{4,256})@",
        _ASSIGNMENT_PATTERN + r"""(?P<assigned>[^\x00-\x20"',;]{6,})""",
        r"(?P<token>[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{16,}){0,2}={0,2})",
    ]
)

# Size of the context window on each side of a candidate.
CONTEXT_BYTES = 40

# A word must appear in at least this many labelled findings to enter the dictionary or get a context weight.
_MIN_SUPPORT = 5
_SHORTEST_WORD, _LONGEST_WORD = 3, 16

_CANDIDATE_RE = re.compile(CANDIDATE_PATTERN.encode())
_PADDING_RE = re.compile(rb"[ \t]+")
_INDENTED_BREAK_RE = re.compile(rf"{_KEY_WHITESPACE_PATTERN}{{2,}}".encode())
_WORD_RE = re.compile(rb"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
_BYTE_CLASS_TABLE = b"".join(
    (
        b"a"
        if byte.islower()
        else b"A" if byte.isupper() else b"0" if byte.isdigit() else b"-"
    )
    for byte in (bytes([value]) for value in range(256))
)
_FINDINGS_TYPE = "array<struct<start: long, end: long, kind: string, probability: double, is_secret: boolean>>"


class _CandidateContext(NamedTuple):
    """A candidate secret with its document path and surrounding text."""

    path: bytes
    before: bytes
    candidate: bytes
    after: bytes

    @classmethod
    def of(cls, match: re.Match[bytes], path: bytes) -> _CandidateContext:
        """Build a context from a regex match, normalizing whitespace.

        Padding would push the variable name out of the context window, and indentation makes a key look less random.
        """
        text, (start, end) = match.string, match.span(match.lastgroup)
        before = _PADDING_RE.sub(
            b" ", text[max(0, match.start() - CONTEXT_BYTES) : start]
        )
        candidate = text[start:end]
        if match.lastgroup == "private_key":
            candidate = _INDENTED_BREAK_RE.sub(b"\n", candidate)
        return cls(path, before, candidate, text[end : end + CONTEXT_BYTES])

    def surroundings(self) -> tuple[list[bytes], ...]:
        """Return four word groups: path words, the two preceding words, all preceding words, and following words."""
        before = _tokenize(self.before[-CONTEXT_BYTES:].rpartition(b"\n")[2])
        return (
            _tokenize(self.path),
            before[-2:],
            before,
            _tokenize(self.after[:CONTEXT_BYTES].partition(b"\n")[0]),
        )


@dataclass(frozen=True)
class _Lexicon:
    """A word dictionary and, for each context word group, the log odds that a word indicates a secret.

    `beginnings` holds the dictionary words' prefixes, used to skip most positions in a long random string.
    """

    dictionary: frozenset[bytes]
    beginnings: frozenset[bytes]
    cues: Sequence[Mapping[bytes, float]]

    @classmethod
    def learn(
        cls,
        contexts: Sequence[_CandidateContext],
        labels: np.ndarray,
        known_words: Iterable[str],
    ) -> _Lexicon:
        context_words = [context.surroundings() for context in contexts]
        word_counts: Counter[bytes] = Counter()
        for context, word_groups, is_secret in zip(contexts, context_words, labels):
            word_counts.update(
                set().union(
                    *word_groups, [] if is_secret else _tokenize(context.candidate)
                )
            )
        dictionary = {
            word for word, support in word_counts.items() if support >= _MIN_SUPPORT
        }
        dictionary.update(word.lower().encode() for word in known_words)
        prefixes = frozenset(word[:_SHORTEST_WORD] for word in dictionary)
        return cls(
            frozenset(dictionary),
            prefixes,
            [_log_odds(word_lists, labels) for word_lists in zip(*context_words)],
        )

    def features(self, context: _CandidateContext) -> list[float]:
        candidate = context.candidate
        length = max(len(context.candidate), 1)
        char_classes = candidate.translate(_BYTE_CLASS_TABLE)
        transitions = Counter(pairwise(char_classes))
        weighted_groups = zip(self.cues, context.surroundings())
        context_weights = [
            [weights.get(word, 0.0) for word in words]
            for weights, words in weighted_groups
        ]
        return [
            len(candidate),
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(candidate).values()
            ),
            *(char_classes.count(char_class) / length for char_class in b"A0-"),
            sum(count for (prev, curr), count in transitions.items() if prev != curr)
            / length,
            sum(transitions[tuple(pair)] for pair in (b"a0", b"0a", b"A0", b"0A"))
            / length,
            sum(abs(prev - curr) <= 1 for prev, curr in pairwise(candidate)) / length,
            self._covered_bytes(candidate.lower()) / length,
            context.before.rstrip(b"\"' \t").endswith((b"=", b":", b"=>")),
            *(
                agg([0.0, *weights])
                for weights in context_weights
                for agg in (min, max)
            ),
        ]

    def _covered_bytes(self, text: bytes) -> int:
        """Count the bytes of `text` covered by dictionary words, using greedy left-to-right longest match."""
        word_end = covered = 0
        for start in range(len(text)):
            if (
                start >= word_end
                and text[start : start + _SHORTEST_WORD] in self.beginnings
            ):
                ends = range(
                    min(start + _LONGEST_WORD, len(text)),
                    start + _SHORTEST_WORD - 1,
                    -1,
                )
                word_end = next(
                    (end for end in ends if text[start:end] in self.dictionary), start
                )
                covered += word_end - start
        return covered


@dataclass(frozen=True)
class SecretScanner:
    """A trained scanner that flags a candidate as a secret if its predicted probability is at least `threshold`."""

    lexicon: _Lexicon
    forest: Forest
    threshold: float = THRESHOLD

    def findings(self, text: Column | str, path: Column | str) -> Column:
        """Return every candidate in the full text, in order, with its half-open byte offsets, kind and prediction."""

        def scan_block(texts: pa.Array, paths: pa.Array) -> pa.Array:
            rows, starts, ends, kinds, probabilities = self._judge(texts, paths)
            is_secret = probabilities >= self.threshold
            findings = to_struct_array(
                start=starts,
                end=ends,
                kind=kinds,
                probability=probabilities,
                is_secret=is_secret,
            )
            return to_list_array(findings, np.bincount(rows, minlength=len(texts)))

        return blockwise_udf(scan_block, _FINDINGS_TYPE)(utf8(text), utf8(path))

    def redacted(self, text: Column | str, path: Column | str) -> Column:
        """Replace each secret in the text with `REDACTION`. Nulls and texts without secrets are unchanged."""

        def redact_block(texts: pa.Array, paths: pa.Array) -> pa.Array:
            rows, starts, ends, _, probabilities = self._judge(texts, paths)
            is_secret = probabilities >= self.threshold
            redacted_texts = [None] * len(texts)
            for row in np.unique(rows[is_secret]):
                original, is_row_secret = texts[row].as_py(), is_secret & (rows == row)
                retained_spans = zip(
                    [0, *ends[is_row_secret]], [*starts[is_row_secret], len(original)]
                )
                redacted_texts[row] = REDACTION.join(
                    original[start:end] for start, end in retained_spans
                )
            return pa.array(redacted_texts, pa.binary())

        return F.coalesce(
            blockwise_udf(redact_block, "binary")(utf8(text), utf8(path)).cast(
                "string"
            ),
            text,
        )

    def _judge(
        self, texts: pa.Array, paths: pa.Array
    ) -> tuple[np.ndarray | pa.Array, ...]:
        """Score each candidate in a block, returning its row index, start, end, kind and probability."""
        locations, kinds, features = [], [], []
        # Prefilter with RE2: it quickly skips the many texts with no candidate, but cannot list the matches.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            path = paths[row].as_py()
            for match in _CANDIDATE_RE.finditer(text):
                locations.append((row, *match.span(match.lastgroup)))
                kinds.append(match.lastgroup)
                features.append(
                    self.lexicon.features(_CandidateContext.of(match, path))
                )
        probabilities = (
            self.forest.probabilities(np.array(features)) if features else np.zeros(0)
        )
        return (
            *np.array(locations, np.int64).reshape(-1, 3).T,
            pa.array(kinds, pa.string()),
            probabilities,
        )


def train_scanner(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_findings: int = MAX_FINDINGS,
) -> SecretScanner:
    """Train a scanner on findings with `path`, `candidate`, `before` and `after` context, and an `is_secret` label.

    Rows with a null candidate or label are dropped, and other nulls are treated as empty.
    `dictionary` supplements the words learned from the findings.
    """
    labelled_df = findings.dropna(subset=["candidate", "is_secret"])
    columns = [
        *(utf8(name).alias(name) for name in _CandidateContext._fields),
        F.col("is_secret").cast("boolean"),
    ]
    rows = training_sample(labelled_df.select(*columns), max_findings).collect()
    contexts = [_CandidateContext(*map(bytes, row[:-1])) for row in rows]
    labels = np.array([row[-1] for row in rows])
    if labels.all() or not labels.any():
        raise CloseoutError(
            "Training needs findings that are secrets and findings that are not"
        )
    lexicon = _Lexicon.learn(contexts, labels, dictionary)
    features = np.array([lexicon.features(context) for context in contexts])
    return SecretScanner(lexicon, train_forest(findings.sparkSession, features, labels))


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, path: Column | str = "source"
) -> DataFrame:
    """Return `doc_id`, `n_candidates`, `n_secrets` and `findings` (offsets, never the matched text) for each row.

    Null or empty texts have no findings, and a null path is treated as empty. Each row is scanned in full
    and independently, regardless of its ID or other columns.
    """
    findings_df = docs.select(
        "doc_id", scanner.findings("text", path).alias("findings")
    )
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    counts = F.size("findings").alias("n_candidates"), F.size(secrets).alias(
        "n_secrets"
    )
    return findings_df.select("doc_id", *counts, "findings")


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, path: Column | str = "source"
) -> DataFrame:
    """Redact the secrets that `scan_secrets` detects in `text`, preserving all rows and columns of `docs`.

    Rows without secrets are unchanged. For redacted rows, `n_chars` is recomputed if the column exists.
    """
    redacted = scanner.redacted("text", path)
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns(
        {"text": redacted} | ({"n_chars": n_chars} if "n_chars" in docs.columns else {})
    )


def _tokenize(text: bytes) -> list[bytes]:
    return [word.lower() for word in _WORD_RE.findall(text)]


def _log_odds(
    word_lists: Sequence[list[bytes]], labels: np.ndarray
) -> dict[bytes, float]:
    """Compute the smoothed log odds ratio of secret to false positive for each context word with enough support."""
    support = {True: Counter(), False: Counter()}
    for words, is_secret in zip(word_lists, labels.tolist()):
        support[is_secret].update(set(words))
    prior_log_odds = math.log(labels.sum() / (~labels).sum())
    frequent_words = (
        word
        for word, count in (support[True] + support[False]).items()
        if count >= _MIN_SUPPORT
    )
    return {
        word: math.log((support[True][word] + 1) / (support[False][word] + 1))
        - prior_log_odds
        for word in frequent_words
    }
