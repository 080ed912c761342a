"""SentencePiece encoding with seeded BPE-dropout, and decoding. Both run in a single pass without a shuffle."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from deedworth.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from deedworth.llm.columns import map_text, struct_array
from deedworth.llm.merges import ABSORBED, MergeQueue, MergeTable
from deedworth.llm.text import code_points, from_utf8, to_utf8

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
# Sample input that exposes unsupported normalisation rules and model types.
_PROBE_TEXT = "Uncharacteristically  ﬁbrous\tzqxwv thereinbefore"


class PieceTokenizer:
    """A SentencePiece BPE tokenizer with byte fallback and no normalisation.

    ``model_path`` is read on the driver, by default from ``TOKENIZER_DIR``. Without dropout the ids match
    SentencePiece's, except that a literal U+2581 is encoded as bytes instead of being treated as a space.
    Every text therefore round-trips exactly.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if self._unknown in self._byte_ids or model.normalize(
            _PROBE_TEXT
        ) != f" {_PROBE_TEXT}".replace(" ", _SPACE_SYMBOL):
            raise ValueError(
                f"{path} must fall back to bytes, put a space before a text and change nothing else"
            )

        piece_bytes, pieces = [], {}
        for piece_id in range(model.get_piece_size()):
            text = model.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " ")
            if model.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(text[3:5]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(b"")
            else:
                piece_bytes.append(text.encode())
                pieces[text] = (piece_id, model.get_score(piece_id))
        self._spellings = to_utf8(pa.array(piece_bytes))
        self._merges = MergeTable(pieces)
        char_to_id = {
            ord(text): piece_id
            for text, (piece_id, _) in pieces.items()
            if len(text) == 1
        }
        self._character_ids = np.full(max(char_to_id) + 2, self._unknown)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())
        if self._encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0
        ).values.tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(f"{path} does not cut text by merges")

    def encode(self, docs: DataFrame, dropout: float = 0.1, seed: int = 0) -> DataFrame:
        """Add or replace ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

        Each candidate merge is skipped with probability ``dropout``. The segmentation depends only on the text, the
        ``doc_id`` and the seed: duplicates with different ids are segmented independently, and a new seed gives a new
        epoch. Null text yields null ids and empty text yields an empty list; both have 0 tokens.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout is a probability")

        def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
            ids = self._encode(texts, keys.to_numpy().view(np.uint64), dropout)
            token_ids = pa.ListArray.from_arrays(
                ids.offsets.astype(np.int32), ids.values, mask=texts.is_null()
            )
            lossless = pc.equal(self._decode(ids), texts.fill_null(""))
            return struct_array(
                token_ids=token_ids, n_tokens=ids.lengths, lossless=lossless
            )

        key = xxhash64(lit(seed), col("doc_id").cast("bigint"))
        encoded = map_text(
            encode_batch,
            "token_ids array<int>, n_tokens bigint, lossless boolean",
            "text",
            key,
            size=2**18,
        )
        return docs.withColumns(
            {name: encoded[name] for name in ("token_ids", "n_tokens", "lossless")}
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token id lists to text. A null list decodes to null.

        Null, unknown and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def decode_batch(lists: pa.Array) -> pa.Array:
            lengths = lists.value_lengths().fill_null(0).to_numpy()
            ids = lists.flatten().fill_null(self._unknown).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, self._unknown
            )
            return pc.if_else(
                lists.is_null(),
                None,
                self._decode(Ragged(ids, lengths_to_offsets(lengths))).cast(
                    pa.binary()
                ),
            )

        return make_valid_utf8(
            arrow_udf(decode_batch, "binary")(token_ids).cast("string")
        )

    def _encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> Ragged:
        texts = texts.fill_null("").cast(pa.string())
        chars = code_points(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        chunks = []
        for start, end in pairwise([0, *self._free_cuts(chars), len(chars.values)]):
            text_offsets = np.maximum(start - chars.offsets[:-1], 0)
            chunks.append(
                self._encode_stretch(
                    chars.between(start, end),
                    keys.view(np.int64) + text_offsets,
                    dropout,
                )
            )
        return Ragged.rejoin(chunks)

    def _free_cuts(self, chars: Ragged) -> Iterator[int]:
        """Advance each chunk boundary to the next position that no merge spans, so chunking does not change the ids."""
        for start, end in pairwise([*chars.cuts(), len(chars.values)]):
            symbols = self._character_ids.take(chars.values[start:end], mode="clip")
            yield from start + 1 + np.flatnonzero(
                self._merges.find(symbols[:-1], symbols[1:]) < 0
            )[:1]

    def _encode_stretch(
        self, chars: Ragged, start_keys: np.ndarray, dropout: float
    ) -> Ragged:
        symbols = self._character_ids.take(chars.values, mode="clip")
        position_keys = mix64(concat_ranges(start_keys, chars.lengths).view(np.uint64))
        MergeQueue(self._merges, symbols, position_keys, dropout).run(chars.firsts)

        ids = chars.with_values(symbols.astype(np.int32)).where(symbols != ABSORBED)
        oov_chars = chars.values[symbols == self._unknown]
        counts = np.ones(len(ids.values), np.int64)
        counts[ids.values == self._unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        expanded = np.repeat(ids.values, counts)
        expanded[expanded == self._unknown] = self._byte_ids[
            list(oov_chars.tobytes().decode("utf-32-le").encode())
        ]
        return Ragged(expanded, lengths_to_offsets(counts)[ids.offsets])

    def _spell(self, ids: Ragged) -> Ragged:
        piece_bytes = self._spellings.take(ids.values)
        return Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets])

    def _decode(self, ids: Ragged) -> pa.Array:
        chunk_bounds = pairwise([0, *ids.cuts(), len(ids.values)])
        data = Ragged.rejoin(
            [self._spell(ids.between(start, end)) for start, end in chunk_bounds]
        )
        prefix_spaces = data.firsts[data.values[data.firsts] == ord(" ")]
        offsets = data.offsets - np.searchsorted(prefix_spaces, data.offsets)
        return from_utf8(Ragged(np.delete(data.values, prefix_spaces), offsets))
