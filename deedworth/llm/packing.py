"""Pack token ids into fixed-length training sequences, stored as NumPy files.

Only documents longer than a sequence are split, into full sequences plus a remainder; no tokens are dropped. The
segments are then bin-packed with best-fit decreasing. Each task packs its own rows into shards of bounded size, so
there is no shuffle. A shard has thousands of segments, which keeps padding negligible.

Each shard has two files. ``<shard>.ids.npy`` is the id matrix, with one sequence per row, and can be memory-mapped.
``<shard>.layout.npz`` holds the ``position_ids`` matrix, which restarts at 0 in each segment, and each segment's
``row``, cumulative ``end`` in that row, ``doc_id`` (with ``has_id``) and ``doc_offset`` into the document's tokens.
The Parquet table ``manifest`` lists the shards.
"""

import base64
import io
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedworth.llm import storage
from deedworth.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from deedworth.llm.best_fit import best_fit_decreasing
from deedworth.llm.columns import limit_arrow_batch_size, valid_text
from deedworth.operators.batches import to_lists
from deedworth.operators.partitions import get_shuffle_partitions
from deedworth.sources.files import qualify_path

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_BATCH = 2**19
_MANIFEST_SCHEMA = "shard string, sequences bigint, documents bigint, tokens bigint"
_SEQUENCE_SCHEMA = (
    "shard string, row bigint, input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


def load_encoding(
    ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE rank file, by default from ``TOKENIZER_DIR``. End-of-text gets the next free id."""
    lines = (
        Path(
            ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )


@dataclass(frozen=True)
class PackedCorpus:
    """A folder of packed shards."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoding: tiktoken.Encoding,
        length: int = 2048,
        shard_tokens: int = 2**23,
    ) -> "PackedCorpus":
        """Pack all rows into sequences of ``length`` tokens, in an unused folder accessible to all executors.

        Each document ends with the end-of-text token, which is also used for padding; null or empty text yields only
        that token. Duplicate rows and rows with a null id are packed like any other.
        """
        if length < 1:
            raise ValueError("A sequence holds at least one token")
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        write = partial(
            _write_shards,
            qualify_path(spark, f"{folder}/shards"),
            encoding,
            length,
            shard_tokens,
        )
        texts = docs.select(
            col("doc_id").cast("bigint"), valid_text("text").alias("text")
        )
        texts.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return each shard's name and its sequence, document and token counts."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def sequences(self) -> DataFrame:
        """Read the shards, one row per sequence. ``cu_seqlens`` runs from 0 to the start of the padding."""
        shards = (
            self.manifest()
            .select("shard")
            .repartitionByRange(get_shuffle_partitions(self.spark), "shard")
        )
        return shards.mapInArrow(
            partial(_read_shards, qualify_path(self.spark, f"{self.folder}/shards")),
            _SEQUENCE_SCHEMA,
        )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode the full text as token ids, with no limit on text or word length."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # A very long whitespace run overflows the native regex engine's stack. Fall back to splitting in Python.
        return np.array(encoding._encode_only_native_bpe(text), np.uint32)


def _write_shards(
    folder: str,
    encoding: tiktoken.Encoding,
    length: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    eot = np.array([encoding.eot_token], np.min_scalar_type(encoding.max_token_value))
    doc_ids, documents, num_tokens = [], [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].fill_null("").to_pylist()
        ):
            doc_ids.append(doc_id)
            documents.append(
                np.concatenate([_encode(encoding, text), eot], dtype=eot.dtype)
            )
            num_tokens += len(documents[-1])
            if num_tokens >= shard_tokens:
                yield _write_shard(folder, doc_ids, documents, length, eot[0])
                doc_ids, documents, num_tokens = [], [], 0
    if documents:
        yield _write_shard(folder, doc_ids, documents, length, eot[0])


def _write_shard(
    folder: str,
    doc_ids: list[int | None],
    documents: list[np.ndarray],
    length: int,
    pad_id: np.integer,
) -> pa.RecordBatch:
    doc_lengths = np.array([len(tokens) for tokens in documents])
    num_segments = -(-doc_lengths // length)
    doc_indices, doc_offsets = np.repeat(
        np.arange(len(documents)), num_segments
    ), length * concat_ranges(np.zeros_like(num_segments), num_segments)
    sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, length)
    rows = best_fit_decreasing(sizes, length)

    order = np.lexsort((-sizes, rows))
    doc_indices, doc_offsets, sizes, rows = (
        doc_indices[order],
        doc_offsets[order],
        sizes[order],
        rows[order],
    )
    cumulative_sizes = lengths_to_offsets(sizes)
    ends = cumulative_sizes[1:] - cumulative_sizes[np.searchsorted(rows, rows)]
    ids = np.full((rows[-1] + 1, length), pad_id)
    positions = np.zeros(ids.shape, np.min_scalar_type(length))
    for doc_index, offset, size, row, end in zip(
        *(values.tolist() for values in (doc_indices, doc_offsets, sizes, rows, ends))
    ):
        ids[row, end - size : end] = documents[doc_index][offset : offset + size]
        positions[row, end - size : end] = np.arange(size)

    shard = storage.generate_unique_name()
    segment_doc_ids = pa.array(doc_ids, pa.int64()).take(doc_indices)
    segments = {
        "row": rows,
        "end": ends,
        "doc_id": segment_doc_ids.fill_null(0),
        "has_id": segment_doc_ids.is_valid(),
    }
    layout = io.BytesIO()
    np.savez_compressed(
        layout, position_ids=positions, doc_offset=doc_offsets, **segments
    )
    with storage.create(folder, f"{shard}.ids.npy") as file:
        np.save(file, ids)
    with storage.create(folder, f"{shard}.layout.npz") as file:
        file.write(layout.getbuffer())
    manifest_entry = {
        "shard": shard,
        "sequences": len(ids),
        "documents": len(documents),
        "tokens": doc_lengths.sum(),
    }
    return pa.RecordBatch.from_pylist([manifest_entry])


def _read_shards(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (name for batch in batches for name in batch["shard"].to_pylist()):
        with storage.open_file(f"{folder}/{shard}.ids.npy") as file:
            ids = np.load(file)
        with storage.open_file(f"{folder}/{shard}.layout.npz") as file:
            layout = dict(np.load(io.BytesIO(file.read())))
        bounds = np.searchsorted(layout["row"], np.arange(len(ids) + 1)).astype(
            np.int32
        )
        cu_seqlens = np.insert(layout["end"], bounds[:-1], 0).astype(np.int32)
        segments = {
            "cu_seqlens": Ragged(
                cu_seqlens, bounds + np.arange(len(bounds))
            ).to_arrow(),
            "doc_ids": pa.ListArray.from_arrays(
                bounds, pa.array(layout["doc_id"], mask=~layout["has_id"])
            ),
            "doc_offsets": Ragged(layout["doc_offset"], bounds).to_arrow(),
        }
        batch_size = max(_TOKENS_PER_BATCH // ids.shape[1], 1)
        for rows in (
            np.arange(start, min(start + batch_size, len(ids)))
            for start in range(0, len(ids), batch_size)
        ):
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard, len(rows)),
                    "row": rows,
                    "input_ids": to_lists(ids[rows].astype(np.int32)),
                    "position_ids": to_lists(
                        layout["position_ids"][rows].astype(np.int32)
                    ),
                    **{name: lists.take(rows) for name, lists in segments.items()},
                }
            )
