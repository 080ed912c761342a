"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, with one
bit per language in every slot, so the AND of an n-gram's slots is a bitmask of all languages that contain it. The
predicted language is the one with the most hits after correcting for its filter's false positive rate.
"""

import base64
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    shiftright,
    shiftrightunsigned,
)

from deedworth.llm.arrays import Ragged, mix64
from deedworth.llm.columns import (
    limit_arrow_batch_size,
    map_text,
    slice_by_bytes,
    struct_array,
    valid_text,
)
from deedworth.llm.tables import materialise
from deedworth.llm.text import (
    WORD_SEPARATOR,
    character_ngrams,
    code_points,
    is_word_character,
    pad_with_spaces,
    translate,
)
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df

UNDETERMINED = "und"

_NGRAM_ORDERS = (3, 4, 5)
_NUM_HASHES = 2
_SLOTS_PER_NGRAM = 8
# Tasks populate the filters in blocks of 2**_BLOCK_BITS slots.
_BLOCK_BITS = 16
# Number of text slices or chunks whose n-gram counts a task pre-aggregates before emitting them.
_COUNT_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages. Language ``i`` is stored as bit ``i % 8`` in row ``i // 8`` of ``planes``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, *, min_slots: int = 2**23, max_ratio: float = 4.0
    ) -> "LanguageFilters":
        """Build the filters from the n-gram counts of all texts with a non-null ``lang``.

        An n-gram is added to a language's filter if it occurs in that language at all and its relative frequency is at
        most ``max_ratio`` times as high in any other. This excludes quotations from other languages. The filters have
        at least ``min_slots`` slots and are sized for the language with the most n-grams to keep false positives rare.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        labelled = docs.select(
            col("lang").cast("string"), valid_text("text").alias("text")
        ).dropna(subset="lang")
        partials = labelled.mapInArrow(
            _count_ngrams, "lang string, gram bigint, count bigint"
        )
        counts = materialise(
            partials.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            "language-grams",
        )

        totals = sorted(counts.groupBy("lang").sum("count").collect())
        langs = create_local_df(
            spark,
            [(*row, i) for i, row in enumerate(totals)],
            "lang string, total bigint, bit int",
        )
        frequencies = counts.join(broadcast(langs), "lang").withColumn(
            "share", col("count") / col("total")
        )
        frequencies = frequencies.withColumn(
            "highest", F.max("share").over(Window.partitionBy("gram"))
        )
        members = frequencies.where(col("share") * max_ratio >= col("highest"))
        members = materialise(members.select("gram", "bit"), "language-members")
        max_ngrams = max(
            (row["count"] for row in members.groupBy("bit").count().collect()),
            default=0,
        )
        num_slots = (
            2 ** (max(_SLOTS_PER_NGRAM * max_ngrams, min_slots) - 1).bit_length()
        )
        planes = _build_bit_planes(members, (len(totals) + 7) // 8, num_slots)
        fill_ratios = [
            np.count_nonzero(planes[bit // 8] & 1 << bit % 8) / num_slots
            for bit in range(len(totals))
        ]
        return cls(
            tuple(row.lang for row in totals),
            planes,
            np.array(fill_ratios) ** _NUM_HASHES,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the estimated fraction of n-grams found in that language.

        Ties go to the language that sorts first. Texts that are null or contain no letters get ``und`` with score 0,
        as do all texts if no languages were fitted.
        """
        return map_text(self._identify, "lang_pred string, score double", text)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns without dropping any rows."""
        prediction = self.identify("text")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the filters to a new JSON file."""
        rates = dict(
            zip(self.languages, self.false_positive_rates.tolist(), strict=True)
        )
        bits = base64.b64encode(zlib.compress(self.planes.tobytes())).decode()
        write_json(
            spark,
            path,
            {"false_positive_rates": rates, "shape": self.planes.shape, "bits": bits},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageFilters":
        """Load filters written by :meth:`save`."""
        saved = read_json(spark, path)
        planes = np.frombuffer(
            zlib.decompress(base64.b64decode(saved["bits"])), np.uint8
        ).reshape(saved["shape"])
        rates = saved["false_positive_rates"]
        return cls(tuple(rates), planes, np.array(list(rates.values())))

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        scores = np.vstack([self._shares(texts), np.zeros(len(texts))])
        has_letters = [
            text is not None and any(map(str.isalpha, text))
            for text in texts.to_pylist()
        ]
        best_indices = np.where(has_letters, scores.argmax(axis=0), len(self.languages))
        return struct_array(
            lang_pred=labels.take(best_indices),
            score=scores[best_indices, np.arange(len(texts))],
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate for each language and text, corrected for false positives."""
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        slot_mask = self.planes.shape[1] - 1
        for ngrams in _hash_ngrams(texts):
            ngram_counts += ngrams.lengths
            slots = [
                (ngrams.values >> 32 * i & slot_mask).view(np.int64)
                for i in range(_NUM_HASHES)
            ]
            masks = [
                reduce(np.bitwise_and, map(plane.take, slots)) for plane in self.planes
            ]
            for bit in range(len(self.languages)):
                hits[bit] += _count_bits(masks[bit // 8] & 1 << bit % 8, ngrams.offsets)
        fp_rates = self.false_positive_rates[:, None]
        return np.clip(
            (hits / np.maximum(ngram_counts, 1) - fp_rates) / (1 - fp_rates), 0, 1
        )


def _hash_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """Hash the lowercased character n-grams within each word."""
    points = code_points(pad_with_spaces(texts))
    symbols = translate(
        points.values,
        lambda char: (
            ord(char.lower()[0]) if is_word_character(char) else WORD_SEPARATOR
        ),
    )
    return (
        codes.with_values(mix64(codes.values))
        for codes in character_ngrams(points.with_values(symbols), _NGRAM_ORDERS)
    )


def _count_bits(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the nonzero flags between consecutive offsets, using popcount on 64-bit words."""
    words = np.zeros(len(flags) // 64 + 1, "<u8")
    words.view(np.uint8)[: (len(flags) + 7) // 8] = np.packbits(
        flags, bitorder="little"
    )
    prefix_counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)[offsets // 64]
    return np.diff(
        prefix_counts
        - np.bitwise_count(words[offsets // 64] >> (offsets % 64).astype(np.uint64))
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            hash_chunks = (
                ngrams.values
                for part in slice_by_bytes(texts)
                for ngrams in _hash_ngrams(texts[part])
            )
            for hashes in map(
                np.concatenate,
                batched(hash_chunks, _COUNT_BATCH_SIZE * len(_NGRAM_ORDERS)),
            ):
                hashes.sort()
                starts = np.flatnonzero(
                    Ragged(hashes, np.array([0, len(hashes)])).run_starts()
                )
                counts = {
                    "gram": hashes[starts].view(np.int64),
                    "count": np.diff(starts, append=len(hashes)),
                }
                yield pa.record_batch(
                    {"lang": pa.repeat(language, len(starts)), **counts}
                )


def _build_bit_planes(
    members: DataFrame, num_planes: int, num_slots: int
) -> np.ndarray:
    """Build the bit planes by setting the language bit of each ``(gram, bit)`` row in all of the n-gram's slots."""
    slots = [
        shiftrightunsigned("gram", 32 * i).bitwiseAND(num_slots - 1)
        for i in range(_NUM_HASHES)
    ]
    block_size = min(2**_BLOCK_BITS, num_slots)

    def build_block(rows: pa.Table) -> pa.Table:
        masks = np.zeros(block_size, np.uint8)
        np.bitwise_or.at(
            masks,
            rows["slot"].to_numpy() % block_size,
            (1 << rows["bit"].to_numpy() % 8).astype(np.uint8),
        )
        return (
            rows.select(["plane", "block"])
            .slice(0, 1)
            .append_column("masks", pa.array([masks.tobytes()]))
        )

    blocks = (
        members.select("bit", explode(array(*slots)).alias("slot"))
        .withColumns(
            {"plane": shiftright("bit", 3), "block": shiftright("slot", _BLOCK_BITS)}
        )
        .groupBy("plane", "block")
        .applyInArrow(build_block, "plane int, block bigint, masks binary")
    )
    planes = np.zeros((num_planes, num_slots), np.uint8)
    for plane, block, masks in blocks.collect():
        planes[plane, block * block_size : (block + 1) * block_size] = np.frombuffer(
            masks, np.uint8
        )
    return planes
