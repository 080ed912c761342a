"""64-bit hashes of the words, shingles and character n-grams in a batch of texts. Null texts are treated as empty."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedworth.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Marks word boundaries in an array of symbols.
WORD_SEPARATOR = 0

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def to_utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def from_utf8(encoded: Ragged) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array."""
    return pa.LargeStringArray.from_buffers(
        len(encoded), pa.py_buffer(encoded.offsets), pa.py_buffer(encoded.values)
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32_bytes = to_utf8(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32_bytes, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy()),
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words from adjacent texts do not merge."""
    return pc.binary_join_element_wise(
        "", texts.fill_null("").cast(pa.string()), "", " "
    )


def translate(codes: np.ndarray, map_character: Callable[[str], int]) -> np.ndarray:
    """Map code points with ``map_character``, which is called once per distinct character."""
    codes = codes.astype(np.int64)
    lookup_table = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup_table[codes] = 1
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        map_character(chr(code)) for code in distinct_codes.tolist()
    ]
    return lookup_table[codes]


def is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each word, after lowercasing A to Z and splitting on ASCII whitespace."""
    data = to_utf8(pc.ascii_lower(pad_with_spaces(texts)))
    is_word_byte = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Ragged(
        _hash_spans(data.values, starts, ends - starts),
        np.searchsorted(starts, data.offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges eight bytes at a time. Most words need only their first block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        block_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_block_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_block_counts)
    blocks = (
        block_view[starts[spans] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
    )
    hashes[long_spans] += Ragged(
        mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(extra_block_counts),
    ).sums(np.uint64)
    return mix64(hashes)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` consecutive words, in text order.

    A shorter text produces one shingle, hashed as if ``width`` were its word count. A text with no words produces none.
    """
    num_words = len(words.values)
    lengths = words.lengths[words.lengths > 0]
    row_starts = words.firsts
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values.copy()
    is_complete = np.ones(num_words, bool)
    for offset in range(1, width):
        terms = padded[offset : offset + num_words] * pow(GOLDEN_GAMMA, offset, 2**64)
        terms[row_starts[lengths <= offset]] = 0
        hashes += terms
        is_complete[(row_starts + lengths - offset)[lengths > offset]] = False
    return words.with_values(mix64(hashes)).where(is_complete)


def character_ngrams(symbols: Ragged, orders: Sequence[int]) -> Iterator[Ragged]:
    """For each order (at least 3), yield the hashes of the n-grams within each word and its surrounding separators.

    Every row of ``symbols`` must start and end with ``WORD_SEPARATOR``. Very long rows are yielded in chunks.
    """
    if min(orders) < 3:
        raise ValueError("Character n-grams have at least three symbols")
    for start, end in pairwise([0, *symbols.cuts(), len(symbols.values)]):
        chunk = symbols.between(start, end)
        chunk_size = end - start
        padded = np.pad(
            symbols.values[start : end + max(orders)], (0, max(orders))
        ).astype(np.uint64)
        is_word_symbol = padded != WORD_SEPARATOR
        hashes = padded[:chunk_size].copy()
        is_within_word = np.ones(chunk_size, bool)
        for order in range(2, max(orders) + 1):
            hashes += 1
            hashes *= GOLDEN_GAMMA
            hashes += padded[order - 1 : order - 1 + chunk_size]
            if order in orders:
                yield chunk.with_values(hashes).where(is_within_word)
            is_within_word &= is_word_symbol[order - 1 : order - 1 + chunk_size]
