"""Byte-level BPE vocabulary: merge rules and the lookahead they require of a streaming encoder."""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from closeout.errors import CloseoutError
from closeout.llm.arrays import expand_ranges
from closeout.llm.texts import to_list_array, unpack_binary


class Vocabulary:
    """The token ids, ranked merge rules and special tokens of a BPE tokenizer.

    Within a piece, the pair with the lowest rank is merged first, with ties broken left to right.
    """

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: dict[str, int],
    ):
        self.lookahead = compute_lookahead(merges)
        self.special_ids = {text.encode(): token for text, token in special_ids.items()}
        self.spellings = {
            token: token_bytes
            for token_bytes, token in [*ids.items(), *self.special_ids.items()]
        }
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._packed_pairs = pd.Index(
            [(left << 32) + right for left, right in self._ranks], np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids."""
        get_rank = self._ranks.get
        tokens = [None, *self.byte_ids[list(data)].tolist(), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = self._merged.item(rank), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (
                    rank := get_rank((tokens[left], tokens[next_pos[left]]))
                ) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    def merge_all(self, pieces: pa.Array) -> pa.Array:
        """Tokenize a batch of short pieces as rows of a matrix, applying one merge per row in each vectorized step."""
        data, offsets = unpack_binary(pieces)
        rows = np.arange(len(pieces))
        width = np.diff(offsets).max(initial=0) + 1
        byte_positions = expand_ranges(rows * width, np.diff(offsets))
        # Each row ends with a -1 sentinel that never merges. Viewed as unsigned, a rank of -1 is the maximum value.
        tokens, ranks = np.full((2, len(pieces) * width), -1)
        tokens[byte_positions] = self.byte_ids[data]
        ranks[byte_positions] = self._ranks_of(
            tokens[byte_positions], tokens[byte_positions + 1]
        )
        prev_pos = np.arange(-1, len(tokens) - 1)
        next_pos = np.arange(1, len(tokens) + 1)
        while len(rows):
            pos = rows * width + ranks.view(np.uint64).reshape(-1, width).take(
                rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[pos] >= 0
            rows, pos = rows[can_merge], pos[can_merge]
            left = prev_pos[pos]
            right = next_pos[pos]
            next_right = next_pos[next_pos[pos]]
            tokens[pos], tokens[right], ranks[right] = self._merged[ranks[pos]], -1, -1
            next_pos[pos], prev_pos[next_right] = next_right, pos
            ranks[left] = self._ranks_of(tokens[left], tokens[pos])
            ranks[pos] = self._ranks_of(tokens[pos], tokens[next_right])
        is_token = tokens >= 0
        return to_list_array(
            tokens[is_token].astype(np.int32), is_token.reshape(-1, width).sum(axis=1)
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._packed_pairs.get_indexer((left << 32) + right)


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the number of bytes that must follow a token before it is final.

    The effect of unseen input propagates left one token at a time, and only through merges of increasing
    rank: if a merge's right token is unstable, so are its left token and its result. `max_distance` holds
    the maximum distance from the start of each unstable token to the end of the input.
    """
    max_distance = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if (
            left not in max_distance
            or right not in max_distance
            or left + right in max_distance
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token from earlier ones"
            )
        max_distance[left + right] = max_distance[right] + len(left)
        max_distance[left] = max(max_distance[left], max_distance[left + right])
    return max(max_distance.values())


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary from a `tokenizers` JSON file. The file only needs to exist on the driver."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise CloseoutError(f"{path} is not a plain byte-level BPE tokenizer")
    # The format maps printable bytes to themselves and the rest to code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable, 256))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = {
        token_to_bytes(token): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in special_ids
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return Vocabulary(
        ids,
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        special_ids,
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
