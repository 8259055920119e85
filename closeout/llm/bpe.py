"""Streaming byte-level BPE encoder and decoder with bounded state.

Later input can change how earlier bytes are merged, but only within a distance determined by the
merge list (Berglund and van der Merwe, 2023). The encoder emits a token once it has seen that much
*lookahead*, or the token's piece has ended. The decoder buffers only the bytes of an incomplete
UTF-8 character. Both are narrow transformations and require no shuffle.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from closeout.llm.arrays import run_start_mask
from closeout.llm.bpe_vocabulary import Vocabulary
from closeout.llm.texts import (
    blockwise_udf,
    to_list_array,
    pack_binary,
    to_struct_array,
    unpack_binary,
    utf8,
)

# Number of characters (encoder) or tokens (decoder) per `feed` call.
CHUNK_SIZE = 1 << 20

# End-of-text sentinel within a stream. This lone surrogate encodes to 0xFF, which never occurs in valid UTF-8.
TEXT_END = "\udcff"

# Contraction suffixes. Each completes a piece that starts with an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added after Unicode 16. The `tokenizers` library classifies them as symbols.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_SYMBOL, _LETTER, _NUMBER, _SPACE, _BORDER = range(5)

# Length buckets for batched merging. Longer pieces are merged one window at a time.
_BATCH_LENGTHS = (8, 16, 128)


def encode(
    text: Column | str, vocabulary: Vocabulary, chunk: int = CHUNK_SIZE
) -> Column:
    """Encode text of any length as an array of token ids. Null or empty text yields an empty array.

    Special tokens are recognized in the text but never added. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    return _nondeterministic_udf(
        partial(_encode_block, Encoder(vocabulary), chunk), "array<int>", chunk
    )(utf8(text))


def decode(
    ids: Column | str, vocabulary: Vocabulary, chunk: int = CHUNK_SIZE
) -> Column:
    """Decode an array of token ids, skipping null and unknown ids. A null array yields an empty string.

    Special tokens are included in the output, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return blockwise_udf(partial(_decode_block, Decoder(vocabulary), chunk), "string")(
        ids
    )


def round_trip(
    text: Column | str, vocabulary: Vocabulary, chunk: int = CHUNK_SIZE
) -> Column:
    """Encode and decode text, returning a struct of the token `ids` and the decoded `text`.

    Uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_block(encoder, chunk, texts)
        return to_struct_array(ids=ids, text=_decode_block(decoder, chunk, ids))

    return _nondeterministic_udf(
        encode_and_decode, "ids array<int>, text string", chunk
    )(utf8(text))


class Encoder:
    """Streaming BPE encoder whose output is independent of chunk boundaries.

    Text is pre-tokenized into *pieces*, which merges never cross: runs of letters, numbers or symbols with
    an optional leading space, runs of whitespace, contractions and special tokens. Between chunks the
    encoder buffers the trailing characters whose piece is still undetermined, and the bytes of the
    incomplete piece whose tokens are not yet final.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.held_text, self.held_bytes = "", b""
        self.text_end_id = vocabulary.byte_ids[0xFF]
        self._vocabulary = vocabulary
        self._kinds = _character_classes()
        special_tokens = sorted(
            (token.decode() for token in vocabulary.special_ids), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or r"\A(?!)"
        )
        # A piece boundary is final once it is followed by two characters that cannot be part of a special token.
        self._margin = max(map(len, special_tokens), default=0) + 2

    def feed(self, chunk: str, last: bool = False) -> np.ndarray:
        """Consume `chunk` and return the ids that are now final. The encoder is reusable after the `last` chunk."""
        text = self.held_text + chunk
        starts = np.append(self._piece_starts(text), len(text))
        stable_end = len(text) if last else max(0, len(text) - self._margin)
        starts = starts[starts <= stable_end]
        # Buffer a short incomplete piece in full. For a long one, two extra characters let the next chunk resume it.
        num_consumed = (
            stable_end - 2 if stable_end - starts[-1] > self._margin else starts[-1]
        )

        data = np.frombuffer(
            text[:num_consumed].encode(errors="surrogateescape"), np.uint8
        )
        byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
            starts[1:]
        ] + len(self.held_bytes)
        data = np.concatenate([np.frombuffer(self.held_bytes, np.uint8), data])
        pieces = pack_binary(data, np.diff(byte_starts, prepend=0, append=len(data)))
        stable_ids, self.held_bytes = self._stable_tokens(pieces[-1].as_py())
        self.held_text = text[num_consumed:]
        return np.concatenate(
            [self._closed_tokens(pieces[:-1]), np.array(stable_ids, np.int32)]
        )

    def _piece_starts(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(
            (text + TEXT_END).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        char_classes = self._kinds.take(code_points)
        special_spans = [match.span() for match in self._special.finditer(text)]
        for start, end in special_spans:
            char_classes[start:end] = _BORDER
        is_start = run_start_mask(char_classes) | (char_classes == _BORDER)
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")
        for suffix_start in (
            np.flatnonzero(
                is_start[:-1]
                & (code_points[:-1] == ord("'"))
                & (char_classes[1:] == _LETTER)
            )
            + 1
        ).tolist():
            for suffix in CONTRACTIONS:
                if text.startswith(suffix, suffix_start):
                    is_start[suffix_start], is_start[suffix_start + len(suffix)] = (
                        False,
                        True,
                    )
        return np.flatnonzero(is_start[:-1])

    def _closed_tokens(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of complete pieces, merging each distinct piece only once."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        special_tokens = pa.array(list(self._vocabulary.special_ids), pa.binary())
        buckets = np.searchsorted(_BATCH_LENGTHS, pc.binary_length(distinct))
        buckets[pc.is_in(distinct, special_tokens).to_numpy(zero_copy_only=False)] = (
            len(_BATCH_LENGTHS)
        )
        *batches, unbatched = (
            distinct.filter(buckets == bucket)
            for bucket in range(len(_BATCH_LENGTHS) + 1)
        )
        unbatched_ids = pa.array(
            map(self._all_tokens, unbatched.to_pylist()), pa.list_(pa.int32())
        )
        merged = pa.concat_arrays(
            [*map(self._vocabulary.merge_all, batches), unbatched_ids]
        )
        inverse_order = np.argsort(np.argsort(buckets, kind="stable"))
        return (
            merged.take(inverse_order[dict_encoded.indices.to_numpy()])
            .flatten()
            .to_numpy()
        )

    def _all_tokens(self, piece: bytes) -> list[int]:
        if piece in self._vocabulary.special_ids:
            return [self._vocabulary.special_ids[piece]]
        stable_ids, remainder = self._stable_tokens(piece)
        return stable_ids + self._vocabulary.merge(remainder)

    def _stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the leading tokens of a piece that are followed by a full lookahead, and the remaining bytes."""
        vocabulary = self._vocabulary
        stable_ids = []
        start = 0
        stride = 8 * vocabulary.lookahead + 1
        for end in [*range(stride, len(data), stride), len(data)]:
            for token in vocabulary.merge(data[start:end]):
                token_end = start + len(vocabulary.spellings[token])
                if token_end + vocabulary.lookahead > end:
                    break
                stable_ids.append(token)
                start = token_end
        return stable_ids, data[start:]


class Decoder:
    """Streaming BPE decoder. Buffers up to three bytes of an incomplete UTF-8 character between chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.held_bytes = b""
        # All out-of-range ids map to the last entry, which is empty.
        tokens = range(max(vocabulary.spellings) + 2)
        self._spellings = pa.array(
            [vocabulary.spellings.get(token, b"") for token in tokens]
        )

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Consume `ids` and return the completed characters. The decoder is reusable after the `last` chunk."""
        token_bytes, _ = unpack_binary(
            self._spellings.take(
                np.minimum(ids.astype(np.uint64), len(self._spellings) - 1)
            )
        )
        data = self.held_bytes + token_bytes.tobytes()
        complete_end = (
            len(data) if last else len(data) - _count_incomplete_utf8_bytes(data[-3:])
        )
        self.held_bytes = data[complete_end:]
        return data[:complete_end].decode(errors="replace")


def _nondeterministic_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk: int
) -> Callable[..., Column]:
    """Build a UDF marked nondeterministic, so Spark does not re-evaluate it for every use of its result."""
    return blockwise_udf(func, return_type, 4 * chunk).asNondeterministic()


def _encode_block(encoder: Encoder, chunk: int, texts: pa.Array) -> pa.Array:
    stream = "".join(
        text_bytes.decode(errors="replace") + TEXT_END
        for text_bytes in texts.to_pylist()
    )
    ids = np.concatenate(
        [
            encoder.feed(stream[chunk_slice], last)
            for chunk_slice, last in _chunk_slices(len(stream), chunk)
        ]
    )
    is_end = ids == encoder.text_end_id
    return to_list_array(ids[~is_end], np.diff(np.flatnonzero(is_end), prepend=-1) - 1)


def _decode_block(decoder: Decoder, chunk: int, rows: pa.Array) -> pa.Array:
    def decode_row(row: pa.ListScalar) -> str:
        ids = row.values.drop_null().to_numpy() if row.is_valid else ()
        return "".join(
            decoder.feed(ids[chunk_slice], last)
            for chunk_slice, last in _chunk_slices(len(ids), chunk)
        )

    return pa.array(map(decode_row, rows), pa.string())


def _count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that belong to an incomplete UTF-8 sequence."""
    seen = missing = 0
    for byte in data:
        if byte >= 0xC0:
            seen = 1
            missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        elif byte >= 0x80 and missing:
            seen, missing = seen + 1, missing - 1
        else:
            missing = 0
    return seen if missing else 0


def _chunk_slices(length: int, size: int) -> list[tuple[slice, bool]]:
    """Return `(slice, is_last)` pairs for consecutive chunks of `size` elements."""
    return [
        (slice(start, start + size), start + size >= length)
        for start in range(0, length, size)
    ]


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    for bounds in (span.split("-") for span in _NEWER_CHARACTERS):
        char_classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = _SYMBOL
    char_classes[ord(TEXT_END)] = _BORDER
    return char_classes
