"""Test the suffix tree model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from deedworth.llm import queries
from deedworth.llm.suffix_tree import SuffixTreeModel
from deedworth.session import temporary_settings
from deedworth.sources.scratch import scratch_table, get_shared_folder
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words

END_TOKEN = b""
METRIC_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][token] += 1
        self.seen = {
            context: counts.total() for context, counts in self.followers.items()
        }
        candidates = [
            context for context, total in self.seen.items() if context and total >= 2
        ]
        selected = [
            context for context in candidates if self.divergence(context) >= 0.02
        ]
        self.states = {
            (),
            *(context[start:] for context in selected for start in range(len(context))),
        }

    @staticmethod
    def events(text: str | None) -> list[tuple[tuple, bytes]]:
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            (tokens[max(index - 3, 0) : index], tokens[index])
            for index in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: bytes) -> float:
        counts = self.followers[context]
        total = self.seen[context]
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - 1, 0)
            + len(counts) * self.probability(context[1:], token)
        ) / total

    def divergence(self, context: tuple) -> float:
        counts = self.followers[context]
        total = self.seen[context]
        leave_one_out_probs = {
            token: max(count - 2, 0) / (total - 1) for token, count in counts.items()
        }
        ratios = {
            token: prob / self.probability(context[1:], token)
            for token, prob in leave_one_out_probs.items()
        }
        return sum(
            count / total * math.log(ratios[token] + len(counts) / total)
            for token, count in counts.items()
        )

    def figures(self, text: str | None) -> tuple:
        events = self.events(text)
        states = [
            next(
                history[start:] for start in range(4) if history[start:] in self.states
            )
            for history, _ in events
        ]
        return (
            len(events),
            sum(token in self.followers[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(
                math.log10(self.probability(state, token))
                for state, (_, token) in zip(states, events)
            ),
        )


def make_phrases(seed: int) -> str:
    """Generate text with phrases whose last word is predictable only from all three preceding words."""
    return " ".join(
        random.Random(seed).choices(["a b c d", "x b c y", "p q", "r", "s"], k=30)
    )


def test_edge_case_scores_match_reference_across_lookup_strategies(spark, tmp_path):
    train = [*EDGE_CASE_ROWS, *((seed, make_phrases(seed)) for seed in range(100, 140))]
    reference = ReferenceSuffixTree([text for _, text in train])
    assert (b"x", b"b", b"c") in reference.states
    for state in reference.states:
        assert sum(
            reference.probability(state, token)
            for token in [*reference.followers[()], b"unseen"]
        ) == pytest.approx(1)

    SuffixTreeModel.fit(documents(spark, train)).save(str(tmp_path))
    model = SuffixTreeModel.load(spark, str(tmp_path))
    eval_rows = [*EDGE_CASE_ROWS, (50, f"{make_phrases(0)} a b c unseen")]
    assert model.states.count() == len(reference.states) - 1
    expected = sorted(reference.figures(text) for _, text in eval_rows)
    for local_share in (0, 1e-3, 1):
        actual = model.score(documents(spark, eval_rows), local_share=local_share)
        np.testing.assert_allclose(
            rows(actual.select(METRIC_COLUMNS)), expected, rtol=1e-10
        )


def test_rare_context_is_not_pruned_in_large_corpus(spark):
    texts = [*["a b c d", "x b c y"] * 4, "filler " * 100_000]
    reference = ReferenceSuffixTree(texts)
    model = SuffixTreeModel.fit(documents(spark, enumerate(texts)))
    assert (b"x", b"b", b"c") in reference.states
    assert model.states.count() == len(reference.states) - 1
    eval_texts = ["x b c y", "x b c d"]
    for local_share in (0, 1e-3):
        actual = to_indexed_pandas(
            model.score(
                documents(spark, enumerate(eval_texts)), local_share=local_share
            ),
            "doc_id",
        )
        np.testing.assert_allclose(
            actual[METRIC_COLUMNS], list(map(reference.figures, eval_texts)), rtol=1e-10
        )


def test_scoring_disk_usage_is_below_input_size(spark):
    texts = [
        " ".join(f"w{text_index}.{word_index}" for word_index in range(5_000))
        for text_index in range(4)
    ] * 3
    docs = documents(spark, enumerate(texts))
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    model = SuffixTreeModel.fit(docs)
    existing_files = set(scratch_dir.rglob("*.parquet"))
    actual = to_indexed_pandas(model.score(docs, local_share=1), "doc_id")
    assert sum(
        file.stat().st_size
        for file in set(scratch_dir.rglob("*.parquet")) - existing_files
    ) < sum(map(len, texts))
    np.testing.assert_allclose(
        actual[METRIC_COLUMNS],
        list(map(ReferenceSuffixTree(texts).figures, texts)),
        rtol=1e-10,
    )


def test_fit_materializes_only_final_states_and_entries(spark):
    texts = [" ".join(f"w{word_index}" for word_index in range(3_000))] * 4
    row_counts = []

    def record_row_count(df, purpose):
        table = scratch_table(df, purpose)
        row_counts.append(table.count())
        return table

    with patch("deedworth.llm.tables.scratch_table", record_row_count):
        model = SuffixTreeModel.fit(documents(spark, enumerate(texts)), max_depth=1)
    assert (model.states.count(), model.entries.count()) == (3_001, 6_002)
    assert sum(row_counts) < 9_100


def test_counting_uses_no_more_tasks_than_key_ranges(spark):
    partition_counts = []

    def record_partition_count(df, purpose):
        partition_counts.append(df.rdd.getNumPartitions())
        return scratch_table(df, purpose)

    shuffle_settings = temporary_settings(spark, {"spark.sql.shuffle.partitions": "50"})
    with shuffle_settings, patch(
        "deedworth.llm.tables.scratch_table", record_partition_count
    ):
        model = SuffixTreeModel.fit(documents(spark, [(1, "a b a")]), max_depth=0)
    assert (model.train_tokens, model.vocabulary_size) == (4, 3)
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism


def test_handles_empty_input(spark):
    model = SuffixTreeModel.fit(documents(spark, []))
    assert rows(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert rows(model.score(documents(spark, []))) == []


def test_scoring_job_outperforms_unigram_baseline_on_held_out_texts(spark, small_dir):
    actual = to_indexed_pandas(
        queries.language_model_scores(spark, small_dir), "doc_id"
    )
    texts = (
        brute_force.read(small_dir, "documents").set_index("doc_id").text.sort_index()
    )
    reference = ReferenceSuffixTree(texts[~actual.held_out])
    np.testing.assert_allclose(
        actual[METRIC_COLUMNS], pd.DataFrame(map(reference.figures, texts)), rtol=1e-10
    )
    assert set(actual.train_tokens) == {reference.seen[()]}
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )
