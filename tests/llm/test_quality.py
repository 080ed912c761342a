"""Test the quality classifier's held-out accuracy and edge-case handling."""

import zlib

from deedworth.llm import queries
from deedworth.llm.quality import QualityClassifier
from deedworth.sources.local import create_local_df
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text, make_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_keyword_stuffed_text(seed: int, **options) -> str:
    """Junk that is made up for the tests: a few words, each many times over."""
    return " ".join(word for word in make_words(seed, 4, **options) for _ in range(15))


def test_held_out_accuracy(spark, medium_dir):
    scored = to_indexed_pandas(queries.quality_scores(spark, medium_dir), "doc_id")
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.index
    ]
    assert len(scored) == len(brute_force.read(medium_dir, "documents"))
    assert scored.predicted.tolist() == (scored.score >= 0.5).tolist()
    held_out = (
        brute_force.read(medium_dir, "labels").join(scored, "doc_id").query("held_out")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_scores_edge_cases_and_unseen_words_before_and_after_reload(spark, tmp_path):
    train = [
        (doc_id, make_text(doc_id) if doc_id % 2 else make_keyword_stuffed_text(doc_id))
        for doc_id in range(100, 180)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in train),
        (0, 1),
        (1, 0),
        (1, 1),
        (3, None),
        (None, 1),
        (101, 1),
    ]
    classifier = QualityClassifier.fit(
        documents(spark, [*train, *EDGE_CASE_ROWS]),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    classifier.save(spark, str(tmp_path / "model.json"))

    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (50, make_text(50)),
            (51, make_keyword_stuffed_text(51, syllables=["zu", "qi"])),
        ],
    )
    scored = to_indexed_pandas(classifier.transform(docs))
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert scored.score.between(0, 1).all()
    assert (
        scored.score[:3].nunique() == scored.groupby("text").score.nunique().max() == 1
    )
    assert scored.predicted.tolist()[-2:] == [1, 0]
    assert to_indexed_pandas(
        QualityClassifier.load(spark, str(tmp_path / "model.json")).transform(docs)
    ).equals(scored)


def test_score_defaults_to_one_half_without_labels(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert rows(
        classifier.transform(documents(spark, [(1, "text")])).select(
            "score", "predicted"
        )
    ) == [(0.5, 1)]
    assert rows(classifier.transform(documents(spark, []))) == []
