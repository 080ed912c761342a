"""Test aggregations and joins of packed records against dictionary-based references."""

import gc
from collections import Counter

import numpy as np
import pyarrow as pa

from deedworth.llm.arrays import KeyIndex, argsort_hashes, mix64
from deedworth.llm.columns import _buffer_batches, map_batches
from deedworth.llm.packed import (
    Packed,
    sum_by_key,
    cell_schema,
    count_by_key,
    pack_records,
)
from deedworth.session import temporary_settings


def test_sorts_and_sums_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    keys = mix64(rng.integers(40, size=5_000, dtype=np.uint64)) ^ rng.integers(
        9, size=5_000, dtype=np.uint64
    )
    assert keys[argsort_hashes(keys)].tolist() == sorted(keys.tolist())
    sums = sum_by_key(
        {"key": keys, "count": np.ones(len(keys), np.uint8)}, "key", ["count"]
    )
    assert list(zip(sums["key"].tolist(), sums["count"].tolist())) == sorted(
        Counter(keys.tolist()).items()
    )


def test_merges_partial_counts_before_filtering_rare_keys():
    numbers = np.random.default_rng(0).integers(3_000, size=5_000, dtype=np.uint64)
    partials = [
        count_by_key({"key": mix64(batch), "number": batch}, "key")
        for batch in np.split(numbers, 2)
    ]
    merged = count_by_key(
        {
            name: np.concatenate([part[name] for part in partials])
            for name in partials[0]
        },
        "key",
        least=2,
    )
    expected = {
        number: count
        for number, count in Counter(numbers.tolist()).items()
        if count >= 2
    }
    assert sorted(zip(merged["number"].tolist(), merged["count"].tolist())) == sorted(
        expected.items()
    )


def test_worker_gc_does_not_rescan_library_objects_after_each_task(spark):
    def count_gc_tracked_objects(batches):
        for _ in batches:
            yield pa.record_batch({"objects": [len(gc.get_objects())]})

    tasks = map_batches(
        spark.range(0, 60, 1, 60), count_gc_tracked_objects, "objects bigint"
    ).collect()
    assert np.median([task.objects for task in tasks]) < 25_000


def test_output_buffer_is_bounded():
    one_mib_batch = pa.record_batch({"byte": np.zeros(2**20, np.uint8)})
    produced = []

    def generate_batches():
        for i in range(500):
            produced.append(i)
            yield one_mib_batch

    buffer_sizes = [
        len(produced) - consumed
        for consumed, _ in enumerate(_buffer_batches(generate_batches()))
    ]
    assert len(buffer_sizes) == 500
    assert 50 < max(buffer_sizes) < 100


def test_join_streams_hot_key_records_in_bounded_batches(spark):
    layout = {"key": np.uint64, "number": np.int64}

    def make_packed(numbers: np.ndarray) -> Packed:
        cells = pack_records(
            {"key": mix64(numbers.astype(np.uint64)), "number": numbers}, layout, 7
        )
        return Packed(
            spark.createDataFrame(pa.table(cells), cell_schema(layout)), layout
        )

    def count_matches(batches, lookup_table):
        index = KeyIndex(lookup_table["key"])
        for batch in batches:
            yield pa.record_batch(
                {
                    "size": [len(batch["key"])],
                    "found": [(index.find(batch["key"]) >= 0).sum()],
                }
            )

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        records = make_packed(np.r_[0:50, np.full(300_000, 3)])
        batch_stats = records.meet(
            [make_packed(np.arange(5))], 7, count_matches, "size bigint, found bigint"
        ).collect()
    assert sum(batch.size for batch in batch_stats) == 300_050
    assert sum(batch.found for batch in batch_stats) == 300_005
    assert max(batch.size for batch in batch_stats) < 70_000
