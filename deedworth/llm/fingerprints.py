"""Document fingerprinting based on locally consistent parsing.

A text is split into phrases of two to about ten symbols, each phrase is hashed, and the hashes are parsed recursively
until a single root hash remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin; Sahinalp and
Vishkin), which depends on only a few neighbouring symbols. A passage therefore has the same interior phrases at every
level regardless of its position, and an edit changes only a few hashes per level.

A fingerprint consists of the root hash, a dash, and the smallest distinct phrase hashes, all in hex. This bottom-k
sketch is a uniform sample of the phrases, used to estimate the Jaccard similarity of two texts' phrase sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from deedworth.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from deedworth.llm.columns import map_text, struct_array, valid_text
from deedworth.llm.text import to_utf8

# Four rounds reduce 64-bit hashes to the labels 0 to 5, whose local maxima are at most ten positions apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = mix64(np.arange(1, 17, dtype=np.uint64)) | 1
_BYTE_HASHES = mix64(np.arange(17, 17 + 256, dtype=np.uint64))


def parse_phrases(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's phrase hashes level by level. Parsing stops for a text once it is reduced to one hash."""
    data = to_utf8(texts)
    hashes = data.with_values(_BYTE_HASHES.take(data.values))
    while len(hashes.values):
        hashes = _hash_phrases(_collapse_runs(hashes))
        yield hashes
        if (hashes.lengths == 1).any():
            hashes = hashes.where(np.repeat(hashes.lengths > 1, hashes.lengths))


def _collapse_runs(hashes: Ragged) -> Ragged:
    """Replace each run of a repeated symbol with a single hash, so that adjacent values always differ."""
    starts = np.flatnonzero(hashes.run_starts())
    repeats = np.diff(starts, append=len(hashes.values)).view(np.uint64) - 1
    return Ragged(
        hashes.values[starts] + repeats * GOLDEN_GAMMA,
        np.searchsorted(starts, hashes.offsets),
    )


def _toss_coins(hashes: Ragged) -> np.ndarray:
    """Reduce hashes to small labels while keeping adjacent values distinct.

    Each round encodes the index and value of the lowest bit that differs from the left neighbour.
    """
    labels, row_starts = hashes.values, hashes.firsts
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[row_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    return labels


def _hash_phrases(hashes: Ragged) -> Ragged:
    """Split at local maxima of the labels, unless that would leave a single-symbol phrase, and hash each phrase."""
    labels = _toss_coins(hashes)
    row_starts = hashes.firsts
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[row_starts + 1] = is_boundary[row_starts - 1] = False
    is_boundary[row_starts] = is_boundary[-1] = True
    bounds = np.flatnonzero(is_boundary)
    positions = np.arange(len(labels)) - np.repeat(bounds[:-1], np.diff(bounds))
    cumsum = np.cumsum(hashes.values * _POSITION_WEIGHTS.take(positions, mode="clip"))
    return Ragged(
        mix64(np.diff(cumsum[bounds[1:] - 1], prepend=np.uint64(0))),
        np.searchsorted(bounds, hashes.offsets),
    )


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of up to ``size`` phrase hashes, sampled from ``first_level`` and above.

    Level 2 phrases are about nine bytes long; lower-level phrases are common to all texts in a language. Null texts are
    treated as empty. Identical texts have identical fingerprints and similarity 1, and the empty text has similarity 0
    with any other text.
    """

    size: int = 128
    first_level: int = 2

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the whole text."""
        return map_text(
            lambda texts: pa.array(self._fingerprints(texts), pa.string()),
            "string",
            text,
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two fingerprints, from 0 to 1, or null if either is null."""

        def score_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
            return pa.array(
                [None if None in pair else self._likeness(*pair) for pair in pairs],
                pa.float64(),
            )

        return arrow_udf(score_batch, "double")(left, right)

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return a struct of all ``fingerprints`` and the similarity (``likeness``) of ``text`` to each of ``others``.

        A text that is repeated in nearby rows is parsed only once.
        """

        def compare_batch(*columns: pa.Array) -> pa.Array:
            texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
            fingerprints = self._fingerprints(texts.dictionary)
            rows = [
                [fingerprints[i] for i in row]
                for row in texts.indices.to_numpy().reshape(len(columns), -1).T
            ]
            scores = [
                [self._likeness(first, other) for other in rest]
                for first, *rest in rows
            ]
            return struct_array(
                fingerprints=pa.array(rows),
                likeness=pa.array(scores, pa.list_(pa.float64())),
            )

        data_type = "fingerprints array<string>, likeness array<double>"
        return map_text(
            compare_batch, data_type, text, *map(valid_text, others), size=2**16
        )

    def _fingerprints(self, texts: pa.Array) -> list[str]:
        roots = np.zeros(len(texts), np.uint64)
        level_keys = [np.empty(0, np.int64)]
        for level, hashes in enumerate(parse_phrases(texts), 1):
            is_root = hashes.lengths == 1
            roots[is_root] = hashes.values[hashes.offsets[:-1][is_root]]
            if level >= self.first_level:
                level_keys.append(
                    hashes.owners << 32 | (hashes.values >> 32).view(np.int64)
                )
        keys = np.sort(np.concatenate(level_keys))
        phrases = Ragged(
            keys.astype(">u4"), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        )
        phrases = phrases.where(phrases.run_starts())
        return [
            f"{root:016x}-{hashes[: self.size].tobytes().hex()}"
            for root, hashes in zip(roots.tolist(), phrases)
        ]

    def _likeness(self, left: str, right: str) -> float:
        """Estimate Jaccard similarity as the fraction of the union's ``size`` smallest hashes present in both."""
        if left == right:
            return 1.0
        sketch_bytes = bytes.fromhex(left.partition("-")[2] + right.partition("-")[2])
        hashes = np.sort(np.frombuffer(sketch_bytes, ">u4").astype(np.uint32))
        duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
        num_shared = np.count_nonzero(
            duplicate_indices - np.arange(len(duplicate_indices)) < self.size
        )
        return num_shared / max(min(len(hashes) - len(duplicate_indices), self.size), 1)
