"""A word-level probabilistic suffix tree language model (Ron, Singer and Tishby, *The Power of Amnesia*).

The states of the tree are variable-length contexts. A context is pruned unless its next-word distribution diverges
from its suffix's, or that of a longer context does. A token is predicted by the longest state that its history ends in:

    P(w | root) = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | s)    = max(c(s w) - 1, 0) / c(s) + backoff(s) P(w | suffix(s))

where ``backoff(s)`` is the probability mass freed by discounting. In log space this is a sum along the path to the
state: one term per state, and one gain per existing ``(state, word)`` entry. All lookups are therefore independent.

Every context that occurs more than once is tested. The entries cover every word, and every word that follows a state
more than once. States and entries both grow with the corpus, so they are stored as tables. Tasks look up frequent keys
locally and join only the rare ones, which keeps hot keys from skewing the join.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from deedworth.llm.arrays import KeyIndex, Ragged, argsort_hashes, mix64
from deedworth.llm.columns import map_batches, map_text, slice_by_bytes, struct_array
from deedworth.llm.keyed_sums import (
    REQUEST_SCHEMA,
    coalesce_scan,
    pack,
    choose_range_count,
    pack_requests,
    sum_matches,
    unpack,
)
from deedworth.llm.packed import (
    Fields,
    Layout,
    Packed,
    sum_by_key,
    cell_schema,
    count_by_key,
    from_cells,
    take_records,
    pack_records,
)
from deedworth.llm.tables import interim_tables, materialise
from deedworth.llm.text import hash_words
from deedworth.session import temporary_settings
from deedworth.sources.files import read_json, write_json
from deedworth.sources.local import create_local_df

# Sentinels: the end-of-text token, which also precedes the first word, and the key of an out-of-bounds context.
_END, _OUTSIDE = mix64(np.array([2**63, 2**63 + 1], np.uint64))
# The key of the empty context. It hashes to 0, so a unigram entry's key is the word's own hash.
_ROOT = 0
# The largest shuffles process this many key partitions sequentially, so that only one is on disk at a time.
# A key's low bits select its partition, so these must be powers of two.
_COUNT_PARTS, _SCORE_PARTS = 2, 4
# Tokens and tree levels are stored as binary cells of hashes, which the default codec compresses poorly.
_CELL_WRITE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Cells are far larger than the rows that Spark's read buffers are sized for.
_CELL_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}
# Token kernels hold only a few input-sized arrays, so a slice of this size still fits in the CPU cache.
_TOKEN_SLICE_BYTES = 2**19
_FIELD_DTYPES = {
    **dict.fromkeys(("key", "state", "suffix", "parent"), np.uint64),
    **dict.fromkeys(("count", "seen", "words", "again", "strong"), np.int64),
    **dict.fromkeys(("probability", "inherited", "left_out", "gain"), np.float64),
}
# Maximum number of 64-bit blocks in the rare-key Bloom filter. A fuller filter lets more false positives into the join.
_FILTER_BLOCKS = 2**21
# A key's low bits select its block, and the six bits at each of these offsets select a bit within it.
_FILTER_SHIFTS = (46, 52, 58)
# Per-task filters are merged in stripes of this many blocks.
_FILTER_STRIPE = 2**12


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree: ``states`` has ``key, depth, count, log_backoff`` and ``entries`` has ``key, depth, count, gain``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every text, including a null or empty one, gets
    an end-of-text token.
    """

    train_tokens: int
    vocabulary_size: int
    states: DataFrame
    entries: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, *, max_depth: int = 3, min_divergence: float = 0.02
    ) -> "SuffixTreeModel":
        """Fit the tree on all rows, with one pass for the unigrams and two per depth.

        A context is retained if its Kullback-Leibler divergence from its suffix is at least ``min_divergence`` nats. A
        leave-one-out estimate is used so that sparsity is not mistaken for divergence. This requires two occurrences of
        the context, regardless of corpus size.
        """
        spark = docs.sparkSession
        hashes = map_text(
            lambda texts: pack(_tokenise(texts)),
            "binary",
            "text",
            size=_TOKEN_SLICE_BYTES,
        )
        tokens = docs.select(hashes.alias("tokens"))
        tokens = tokens.withColumn(
            "size", (octet_length("tokens") / _END.itemsize).cast("int")
        )
        # Neither a context nor its extensions can have positive divergence unless some word follows it three times.
        min_count = 3 if min_divergence > 0 else 2
        states = [
            create_local_df(
                spark, [], "key bigint, depth int, count bigint, log_backoff double"
            )
        ]
        levels = {}
        child_states = create_local_df(spark, [], "parent bigint")
        with interim_tables(spark) as write_temp, temporary_settings(
            spark, _CELL_READ_CONF
        ):
            with interim_tables(spark) as write_tokens, temporary_settings(
                spark, _CELL_WRITE_CONF
            ):
                tokens = write_tokens(tokens, "tokens")
                num_tokens = tokens.agg(F.sum("size")).first()[0] or 0
                tokens, num_ranges = coalesce_scan(
                    tokens.drop("size"), num_tokens
                ), choose_range_count(spark, num_tokens // _COUNT_PARTS)
                word_counts, vocabulary_size = _count_words(tokens, num_ranges).stored(
                    write_temp, "words"
                )
                root_mass, prev_level, level_size = (
                    num_tokens + 0.5 * (vocabulary_size + 1),
                    word_counts,
                    vocabulary_size,
                )
                for depth in range(1, max_depth + 1):
                    with interim_tables(spark) as write_counts:
                        partitions = (
                            _count_continuations(
                                tokens, depth, partition_id, num_ranges
                            )
                            for partition_id in range(_COUNT_PARTS)
                        )
                        partitions, sizes = zip(
                            *(
                                partition.stored(write_counts, "followers")
                                for partition in partitions
                            )
                        )
                        cells = coalesce_scan(
                            reduce(
                                DataFrame.union,
                                (partition.cells for partition in partitions),
                            ),
                            sum(sizes),
                        )
                        continuations, num_join_ranges = Packed(
                            cells, partitions[0].layout
                        ), choose_range_count(spark, level_size + sum(sizes))
                        level = _with_suffix_probabilities(
                            continuations,
                            prev_level,
                            min_count,
                            root_mass,
                            num_join_ranges,
                        )
                        prev_level, level_size = levels[depth] = level.stored(
                            write_temp, f"depth-{depth}"
                        )

            entries, child_level_size = [
                materialise(_build_unigram_entries(word_counts), "gains")
            ], 0
            for depth, (level, level_size) in reversed(levels.items()):
                retained_terms = _prune_terms(
                    level,
                    child_states,
                    min_divergence,
                    choose_range_count(spark, level_size + child_level_size),
                )
                retained_terms = materialise(
                    retained_terms, f"terms-{depth}"
                ).withColumn("depth", lit(depth))
                child_states, child_level_size = (
                    retained_terms.where(isnotnull("parent")),
                    level_size,
                )
                states.append(child_states.select("key", "depth", "count", "term"))
                entries.append(
                    retained_terms.where(isnull("parent")).select(
                        "key", "depth", "count", "term"
                    )
                )
        return cls(
            num_tokens,
            vocabulary_size,
            reduce(DataFrame.union, states),
            reduce(DataFrame.union, entries),
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        local_share: float = 5e-7,
    ) -> DataFrame:
        """Score each row, returning the ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        The scores are the text's log10 probability under the unigram model and under the full tree. ``n_known`` counts
        in-vocabulary tokens. States and entries with at least ``local_share`` of the training tokens, at most
        ``1 / local_share`` per depth, are looked up without a shuffle. This setting does not affect the result.
        """
        # An n-gram has the same key and count as a state and as an entry, so one lookup finds both of its terms.
        terms = self.entries.select(
            "key", "count", (col("depth") == 0).alias("is_word"), "gain"
        )
        terms = terms.union(
            self.states.select("key", "count", lit(False), "log_backoff")
        )
        is_word = col("is_word")
        is_frequent = col("count") >= local_share * self.train_tokens
        word_gain = when(is_word, col("gain")).otherwise(0.0)
        gain_aggs = F.sum(word_gain).alias("word"), F.sum("gain").alias("gain")
        frequent_terms = terms.where(is_frequent).groupBy("key").agg(*gain_aggs)
        rare_terms, depth = (
            terms.where(~is_frequent),
            self.states.agg(F.max("depth")).first()[0] or 0,
        )
        num_rare_terms = rare_terms.count()
        rare_terms = coalesce_scan(rare_terms, num_rare_terms)
        scorer = _LocalScorer(
            depth, frequent_terms.toArrow(), _BloomFilter(rare_terms, num_rare_terms)
        )
        spark = docs.sparkSession
        sum_columns = ("n_tokens", "n_known", "word_gain", "gain")
        partial_schema = "n_tokens bigint, n_known bigint, word_gain double, gain double, tokens binary, unresolved binary"
        local_sums = map_text(
            scorer.score, partial_schema, "text", size=_TOKEN_SLICE_BYTES
        )
        local_results = docs.select(
            struct(*keep).alias("kept"), local_sums.alias("sums")
        )
        rare_columns = {
            "more_known": is_word.cast("double"),
            "more_word_gain": word_gain,
            "more_gain": col("gain"),
        }
        rare_terms = rare_terms.select(
            "key", *(column.alias(name) for name, column in rare_columns.items())
        )
        with interim_tables(spark) as write_temp, temporary_settings(
            spark, _CELL_READ_CONF
        ):
            with temporary_settings(spark, _CELL_WRITE_CONF):
                local_results = write_temp(
                    local_results.select(
                        monotonically_increasing_id().alias("row"), "kept", "sums.*"
                    ),
                    "tokens",
                )
            partial_scores = materialise(
                local_results.select("row", "kept", *sum_columns), "partial-scores"
            )
            num_tokens = partial_scores.agg(F.sum("n_tokens")).first()[0] or 0
            local_results, num_ranges = coalesce_scan(
                local_results, num_tokens
            ), choose_range_count(spark, (num_tokens + num_rare_terms) // _SCORE_PARTS)
            partition_sums = (
                _sum_rare_terms(
                    local_results, rare_terms, depth, partition_id, num_ranges
                )
                for partition_id in range(_SCORE_PARTS)
            )
            partitions = [
                materialise(partition, "rare-scores") for partition in partition_sums
            ]
        rare_scores = (
            reduce(DataFrame.union, partitions)
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in rare_columns))
        )
        oov_baseline = col("n_tokens") * math.log10(
            0.5 / (self.train_tokens + 0.5 * (self.vocabulary_size + 1))
        )
        return partial_scores.join(rare_scores, "row", "left").select(
            "kept.*",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known").cast("bigint")).alias("n_known"),
            (oov_baseline + col("word_gain") + zeroifnull("more_word_gain")).alias(
                "base_score"
            ),
            (oov_baseline + col("gain") + zeroifnull("more_gain")).alias("score"),
        )

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.states.write.parquet(f"{folder}/states")
        self.entries.write.parquet(f"{folder}/entries")
        metadata = {
            "train_tokens": self.train_tokens,
            "vocabulary_size": self.vocabulary_size,
        }
        write_json(self.states.sparkSession, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SuffixTreeModel":
        """Load a saved model."""
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("states", "entries")
        }
        return cls(**read_json(spark, f"{folder}/model.json"), **tables)


def _tokenise(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    return Ragged(
        np.insert(words.values, words.offsets[1:], _END),
        words.offsets + np.arange(len(texts) + 1),
    )


def _iter_context_keys(tokens: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's context key and ``(context, token)`` key, for depth 1, 2 and so on."""
    contexts = np.roll(tokens.values, 1)
    while True:
        keys = tokens.values ^ mix64(contexts)
        yield contexts, keys
        contexts = np.roll(keys, 1)
        contexts[tokens.firsts] = _OUTSIDE


def _compute_ngram_keys(tokens: Ragged, depth: int) -> list[np.ndarray]:
    """Return the keys of the n-grams ending at each token, as one array per order from 1 to ``depth + 1``."""
    return [
        tokens.values,
        *(ngram_keys for _, ngram_keys in islice(_iter_context_keys(tokens), depth)),
    ]


def _in_partition(
    keys: np.ndarray, partition_id: int, num_partitions: int
) -> np.ndarray:
    return keys.astype(np.uint8) & num_partitions - 1 == partition_id


def _build_layout(*names: str) -> Layout:
    return {name: _FIELD_DTYPES[name] for name in names}


def _count_words(tokenised: DataFrame, num_ranges: int) -> Packed:
    """Return ``key, count`` for each distinct token."""

    def count_batch(cells: pa.Array) -> Fields:
        keys, counts = np.unique(unpack(cells, np.uint64).values, return_counts=True)
        return {"key": keys, "count": counts}

    return _merge_counts(
        tokenised, count_batch, _build_layout("key", "count"), num_ranges, least=1
    )


def _count_continuations(
    tokenised: DataFrame, depth: int, partition_id: int, num_ranges: int
) -> Packed:
    """Return ``key, state, count`` for the repeated ``(context, word)`` pairs at this depth in one key partition."""

    def extract_pairs(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = unpack(cells, np.uint64)
        contexts, keys = next(islice(_iter_context_keys(tokens), depth - 1, None))
        mask = _in_partition(keys, partition_id, _COUNT_PARTS)
        for position in range(depth - 1):
            mask[tokens.offsets[:-1][tokens.lengths > position] + position] = False
        indices = np.flatnonzero(mask)
        return contexts[indices], keys[indices]

    def count_batch(cells: pa.Array) -> Fields:
        states, keys = map(
            np.concatenate,
            zip(
                *(
                    extract_pairs(cells[chunk])
                    for chunk in slice_by_bytes(cells, _TOKEN_SLICE_BYTES)
                )
            ),
        )
        return count_by_key({"key": keys, "state": states}, "key")

    return _merge_counts(
        tokenised,
        count_batch,
        _build_layout("key", "state", "count"),
        num_ranges,
        least=2,
    )


def _merge_counts(
    tokenised: DataFrame,
    count_batch: Callable[[pa.Array], Fields],
    layout: Layout,
    num_ranges: int,
    least: int,
) -> Packed:
    """Sum the partial counts from ``count_batch`` by key, dropping keys whose total is below ``least``."""
    partial_layout = {**layout, "count": np.uint32}

    def partition_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(count_batch(batch["tokens"]), partial_layout, num_ranges)
            for batch in batches
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if range_batches := list(batches):
            yield pack_records(
                count_by_key(
                    from_cells(pa.Table.from_batches(range_batches), partial_layout),
                    "key",
                    least,
                ),
                layout,
            )

    partial_counts = map_batches(
        tokenised, partition_counts, cell_schema(layout)
    ).repartitionById(num_ranges, col("range"))
    return Packed(map_batches(partial_counts, merge, cell_schema(layout)), layout)


def _sum_rare_terms(
    local_results: DataFrame,
    rare_terms: DataFrame,
    depth: int,
    partition_id: int,
    num_ranges: int,
) -> DataFrame:
    """Join unresolved n-grams to one key partition of ``rare_terms`` and sum the matches per row."""

    def iter_unresolved_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_bytes(batch["tokens"], _TOKEN_SLICE_BYTES):
            tokens = unpack(batch["tokens"][chunk], np.uint64)
            unresolved_bits = unpack(
                batch["unresolved"][chunk], np.uint8
            ).values.reshape(-1, depth // 8 + 1)
            row_ids = np.repeat(batch["row"][chunk].to_numpy(), tokens.lengths)
            for bit, keys in enumerate(_compute_ngram_keys(tokens, depth)):
                is_unresolved = unresolved_bits[:, bit // 8] & 1 << bit % 8 > 0
                indices = np.flatnonzero(
                    is_unresolved & _in_partition(keys, partition_id, _SCORE_PARTS)
                )
                yield row_ids[indices], keys[indices]

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids, keys = map(np.concatenate, zip(*iter_unresolved_keys(batch)))
            yield pack_requests(row_ids, keys, num_ranges)

    requests = map_batches(
        local_results.select("row", "tokens", "unresolved"),
        build_requests,
        REQUEST_SCHEMA,
    )
    return sum_matches(
        requests,
        rare_terms.where(col("key").bitwiseAND(_SCORE_PARTS - 1) == partition_id),
        num_ranges,
    )


def _matches(records: Fields, by: str, index: KeyIndex, **values: np.ndarray) -> Fields:
    """Inner-join ``records`` to ``index`` on the field ``by``, adding the ``values`` at each matched position."""
    positions = index.find(records[by])
    matched = np.flatnonzero(positions >= 0)
    return take_records(records, matched) | take_records(values, positions[matched])


def _with_context_stats(
    continuations: Packed, prev_level: Packed, min_count: int, num_ranges: int
) -> Packed:
    """Add context statistics to ``continuations`` and partition the result by ``suffix``.

    Only contexts that some word follows at least ``min_count`` times are retained. ``seen`` is the context's count,
    ``words`` is its number of distinct next words, and ``parent`` is its suffix. ``suffix`` is the key of the
    ``prev_level`` entry for the same word after the parent.
    """
    layout = _build_layout("suffix", "key", "count", "state", "parent", "seen", "words")

    def aggregate_by_state(entries: Fields) -> Fields:
        stats = {"again": entries["count"] - 1, "strong": entries["count"] >= min_count}
        return sum_by_key({"state": entries["state"], **stats}, "state", list(stats))

    def to_contexts(entries: Fields) -> Fields:
        parents = entries.get("suffix", np.full_like(entries["key"], _ROOT))
        contexts = {
            "state": entries["key"],
            "seen": entries["count"],
            "parent": parents,
        }
        return take_records(contexts, np.flatnonzero(entries["count"] >= min_count))

    def join_stats(
        batches: Iterable[Fields], stats: Fields, candidates: Fields
    ) -> Iterator[pa.RecordBatch]:
        stats = sum_by_key(stats, "state", ["again", "strong"])
        stats = take_records(stats, np.flatnonzero(stats["strong"]))
        contexts = _matches(
            candidates, "state", KeyIndex(stats["state"]), again=stats["again"]
        )
        contexts["words"] = contexts["seen"] - contexts.pop("again")
        index = KeyIndex(contexts.pop("state"))
        for entries in (
            _matches(batch, "state", index, **contexts) for batch in batches
        ):
            # An entry's key is word XOR mix64(context), so this replaces the context with its suffix.
            entries["suffix"] = (
                entries["key"] ^ mix64(entries["state"]) ^ mix64(entries["parent"])
            )
            yield pack_records(entries, layout, num_ranges)

    stats = continuations.select("state", "count").deal(
        _build_layout("state", "again", "strong"), num_ranges, aggregate_by_state
    )
    candidates = prev_level.select(
        *(name for name in ("key", "count", "suffix") if name in prev_level.layout)
    )
    candidates = candidates.deal(
        _build_layout("state", "seen", "parent"), num_ranges, to_contexts
    )
    partitioned = continuations.deal(_build_layout("state", "key", "count"), num_ranges)
    return Packed(
        partitioned.meet(
            [stats, candidates], num_ranges, join_stats, cell_schema(layout)
        ),
        layout,
    )


def _probabilities(root_mass: float, entries: Fields) -> Fields:
    """Return ``key, probability`` for the entries that a longer n-gram can back off to. Unigrams have no backoff."""
    if "inherited" in entries:
        smoothed = (
            entries["count"] - 1 + entries["words"] * entries["inherited"]
        ) / entries["seen"]
    else:
        smoothed = (entries["count"] + 0.5) / root_mass
    return take_records(
        {"key": entries["key"], "probability": smoothed},
        np.flatnonzero(entries["count"] > 1),
    )


def _with_suffix_probabilities(
    continuations: Packed,
    prev_level: Packed,
    min_count: int,
    root_mass: float,
    num_ranges: int,
) -> Packed:
    """Return the records of :func:`_with_context_stats` with their suffix's probability added as ``inherited``."""
    entries = _with_context_stats(continuations, prev_level, min_count, num_ranges)
    layout = _build_layout(*entries.layout, "inherited")

    def join_suffixes(
        batches: Iterable[Fields], suffixes: Fields
    ) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(suffixes["key"])
        # Sort by suffix to improve compression.
        for batch in (
            take_records(batch, argsort_hashes(batch["suffix"])) for batch in batches
        ):
            yield pack_records(
                _matches(batch, "suffix", index, inherited=suffixes["probability"]),
                layout,
            )

    suffixes = prev_level.select(
        *(
            name
            for name in prev_level.layout
            if name not in ("state", "suffix", "parent")
        )
    )
    suffixes = suffixes.deal(
        _build_layout("key", "probability"),
        num_ranges,
        partial(_probabilities, root_mass),
    )
    return Packed(
        entries.meet([suffixes], num_ranges, join_suffixes, cell_schema(layout)), layout
    )


def _build_unigram_entries(word_counts: Packed) -> DataFrame:
    """Return ``key, depth, count, gain`` for the entries at the root."""

    def to_record_batch(fields: Fields) -> pa.RecordBatch:
        return pa.record_batch(
            {name: values.view(np.int64) for name, values in fields.items()}
        )

    gain = log10(2 * col("count") + 1).alias("gain")
    return word_counts.map(to_record_batch, "key bigint, count bigint").select(
        "key", lit(0).alias("depth"), "count", gain
    )


def _prune_terms(
    level: Packed, child_states: DataFrame, min_divergence: float, num_ranges: int
) -> DataFrame:
    """Prune a level to the contexts that diverge or are parents of ``child_states``, along with their entries.

    Returns ``key, count, term, parent``. A context's term is its log backoff. An entry's term is its gain, and its
    parent is null.
    """
    parent_layout = _build_layout("parent")

    def partition_parents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack_records(
                {"parent": batch["parent"].to_numpy().view(np.uint64)},
                parent_layout,
                num_ranges,
            )

    def aggregate_by_state(entries: Fields) -> Fields:
        count = entries.pop("count")
        suffix_prob = entries.pop("inherited")
        context_count = entries["seen"]
        leave_one_out_gain = count * np.log1p(
            (count - 2)
            / (context_count - 1)
            / (entries["words"] / context_count * suffix_prob)
        )
        return sum_by_key(
            {**entries, "left_out": leave_one_out_gain}, "state", ["left_out"]
        )

    def with_gains(entries: Fields) -> Fields:
        return {
            **entries,
            "gain": np.log10(
                1 + (entries["count"] - 1) / (entries["words"] * entries["inherited"])
            ),
        }

    def to_record_batch(
        keys: np.ndarray, counts: np.ndarray, terms: np.ndarray, parent: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "key": keys.view(np.int64),
                "count": counts,
                "term": terms,
                "parent": parent,
            }
        )

    def prune(
        batches: Iterable[Fields], contexts: Fields, required_parents: Fields
    ) -> Iterator[pa.RecordBatch]:
        contexts = sum_by_key(contexts, "state", ["left_out"])
        contexts["backoff"] = contexts["words"] / contexts["seen"]
        divergence = (
            np.log(contexts["backoff"]) + contexts["left_out"] / contexts["seen"]
        )
        is_parent = (
            KeyIndex(sum_by_key(required_parents, "parent", [])["parent"]).find(
                contexts["state"]
            )
            >= 0
        )
        retained = take_records(
            contexts, np.flatnonzero((divergence >= min_divergence) | is_parent)
        )
        yield to_record_batch(
            retained["state"],
            retained["seen"],
            np.log10(retained["backoff"]),
            pa.array(retained["parent"].view(np.int64)),
        )
        index = KeyIndex(retained["state"])
        for entries in (_matches(batch, "state", index) for batch in batches):
            yield to_record_batch(
                entries["key"],
                entries["count"],
                entries["gain"],
                pa.nulls(len(entries["key"]), pa.int64()),
            )

    stats = level.select("state", "parent", "seen", "words", "count", "inherited")
    stats = stats.deal(
        _build_layout("state", "parent", "seen", "words", "left_out"),
        num_ranges,
        aggregate_by_state,
    )
    required_parents = Packed(
        map_batches(
            child_states.select("parent").coalesce(num_ranges),
            partition_parents,
            cell_schema(parent_layout),
        ),
        parent_layout,
    )
    entries = level.select("state", "key", "count", "words", "inherited")
    entries = entries.deal(
        _build_layout("state", "key", "count", "gain"), num_ranges, with_gains
    )
    return entries.meet(
        [stats, required_parents],
        num_ranges,
        prune,
        "key bigint, count bigint, term double, parent bigint",
    )


class _BloomFilter:
    """A Bloom filter of a table's keys. It drops most unmatched keys before the join and has no false negatives."""

    def __init__(self, table: DataFrame, rows: int):
        num_blocks = min(
            max(2 ** (rows // 4).bit_length(), _FILTER_STRIPE), _FILTER_BLOCKS
        )

        def build_partial_filter(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = np.zeros(num_blocks, np.uint64)
            starts = np.arange(0, num_blocks + 1, _FILTER_STRIPE)
            for batch in batches:
                np.bitwise_or.at(
                    blocks,
                    *_compute_bloom_bits(
                        batch["key"].to_numpy().view(np.uint64), num_blocks
                    ),
                )
            yield pa.record_batch(
                {"start": starts[:-1], "bits": pack(Ragged(blocks, starts))}
            )

        def merge_stripes(cells: pa.Table) -> pa.Table:
            bits = np.bitwise_or.reduce(
                unpack(cells["bits"], np.uint64).values.reshape(-1, _FILTER_STRIPE)
            )
            return pa.table({"start": cells["start"][:1], "bits": [bits.tobytes()]})

        schema = "start bigint, bits binary"
        stripes = (
            table.select("key")
            .mapInArrow(build_partial_filter, schema)
            .groupBy("start")
            .applyInArrow(merge_stripes, schema)
        )
        self.blocks = np.zeros(num_blocks, np.uint64)
        for start, bits in stripes.collect():
            self.blocks[start : start + _FILTER_STRIPE] = np.frombuffer(bits, np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for keys that are definitely not in the table."""
        block_indices, bits = _compute_bloom_bits(keys, len(self.blocks))
        return self.blocks[block_indices] & bits == bits


def _compute_bloom_bits(
    keys: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter block index and its bitmask within that block."""
    bits = reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS)
    )
    return (keys & num_blocks - 1).view(np.int64), bits


class _LocalScorer:
    """Sums the terms of each text's frequent n-grams and flags the n-grams that may match rare terms.

    Each n-gram is the context of the next token. Of the n-grams that end a text, only the end-of-text token can be a
    state, and it serves as the context of the text's first token.
    """

    def __init__(self, depth: int, frequent_terms: pa.Table, rare_filter: _BloomFilter):
        self.depth, self.rare = depth, rare_filter
        self.frequent = KeyIndex(frequent_terms["key"].to_numpy().view(np.uint64))
        # Missing keys have index -1, so append 0.0 as their default.
        self.word_gains, self.gains = (
            np.append(frequent_terms[name].to_numpy(), 0.0) for name in ("word", "gain")
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial sums, its tokens, and a per-token bitmask of unresolved n-grams.

        A term's suffix is also a term and at least as frequent, so an n-gram is looked up only if its suffix may exist.
        """
        tokens = _tokenise(texts)
        word_indices = self.frequent.find(tokens.values)
        gains = np.zeros(len(word_indices))
        unresolved_bits = np.zeros((len(word_indices), self.depth // 8 + 1), np.uint8)
        frequent_positions = np.arange(len(word_indices))
        rare_positions = np.arange(0)
        for bit, keys in enumerate(_compute_ngram_keys(tokens, self.depth)):
            term_indices = (
                self.frequent.find(keys[frequent_positions]) if bit else word_indices
            )
            matched = np.flatnonzero(term_indices >= 0)
            frequent_positions, rare_positions = frequent_positions[matched], np.append(
                rare_positions, frequent_positions.compress(term_indices < 0)
            )
            gains[frequent_positions] += self.gains[term_indices[matched]]
            rare_positions = rare_positions.compress(
                self.rare.may_hold(keys[rare_positions])
            )
            unresolved_bits[:, bit // 8][rare_positions] |= 1 << bit % 8
        return struct_array(
            n_tokens=tokens.lengths,
            n_known=tokens.with_values(word_indices >= 0).sums(np.int64),
            word_gain=tokens.with_values(self.word_gains[word_indices]).sums(),
            gain=tokens.with_values(gains).sums(),
            tokens=pack(tokens),
            unresolved=pack(
                Ragged(
                    unresolved_bits.ravel(), tokens.offsets * unresolved_bits.shape[1]
                )
            ),
        )
