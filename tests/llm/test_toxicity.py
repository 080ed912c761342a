"""The clause grammar on sentences, and the fitted scorer by held-out accuracy. All abuse is made up for the tests."""

import pytest

from deedworth.llm import queries
from deedworth.llm.toxicity import ToxicityScorer
from deedworth.sources.local import create_local_df
from tests import brute_force
from tests.compare import to_indexed_pandas, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
WEIGHTS = {
    "A stupid bug.": 1.0,
    "You are an idiot.": 3.5,
    "YOU’RE an utter idiot!": 4.0,
    "You are not an idiot.": 0.35,
    "It is not late. You idiot.": 3.5,
    "They said you are an idiot.": 0.35,
    'The line "you idiot" is rude.': 0.35,
    '"Hello" you idiot': 3.5,
    "I thank you. Trash goes there.": 0.0,
    "You are trash": 2.5,
    "We will kill the process.": 0.0,
    "I will kill you.": 4.0,
    "I will never hurt you.": 0.4,
    "I would never, ever hurt you.": 0.25,
    "No, you are an idiot": 3.5,
    "No, I will kill you": 4.0,
    "I don't care—you moron": 3.5,
    "It is not clever but stupid": 1.0,
    "If it starts to hurt, you should rest.": 0.0,
    "You, sir, are an idiot": 3.5,
    "They said, you are an idiot.": 0.35,
    "I told you that you are an idiot": 3.5,
    "I said I will kill you": 4.0,
    "They said I said you are an idiot": 0.35,
}


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    actual = documents(spark, enumerate(WEIGHTS)).select(
        "text", ToxicityScorer().assess("text").alias("found")
    )
    actual = to_indexed_pandas(actual.select("text", "found.*"), "text")
    assert actual.weight.to_dict() == pytest.approx(WEIGHTS)
    assert (actual.score >= 0.7).to_dict() == {
        text: weight > 2 for text, weight in WEIGHTS.items()
    }


def test_matches_returns_abusive_clauses_with_weights(spark):
    text = "Fine day. You are an IDIOT! We will kill the process. I will kill you"
    docs = documents(spark, [*EDGE_CASE_ROWS, (50, text)])
    *edge_case_matches, abusive_matches = (
        matches
        for (matches,) in docs.select(ToxicityScorer().matches("text")).collect()
    )
    assert edge_case_matches == [[]] * len(EDGE_CASE_ROWS)
    assert abusive_matches == [("you are an idiot .", 3.5), ("i will kill you", 4.0)]


def test_fit_learns_insult_stems_and_ignores_other_words_in_near_duplicates(
    spark, tmp_path
):
    toxic_texts = [
        f"{make_text(seed)} zorg{suffix} {make_text(seed + 50)} zorgo"
        for seed, suffix in enumerate("aeiuy" * 4, start=3)
    ]
    toxic_texts += [f"quux {make_text(seed)} zorga zorgi" for seed in range(200, 215)]
    texts = list(
        enumerate(
            [*toxic_texts, *(make_text(seed) for seed in range(300, 500))], start=100
        )
    )
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in texts]
    labels += [(0, 1), (1, 0), (3, None), (None, 1), (100, 1)]
    scorer = ToxicityScorer.fit(
        documents(spark, [*texts, *EDGE_CASE_ROWS]),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    scorer.save(spark, str(tmp_path / "scorer.json"))
    scorer = ToxicityScorer.load(spark, str(tmp_path / "scorer.json"))
    assert scorer.insult_stems == ("zorg",)

    scored = to_indexed_pandas(
        scorer.transform(
            documents(
                spark, [*EDGE_CASE_ROWS, (50, "quux ba quux"), (51, "Zorgle ba zorgat")]
            )
        )
    )
    assert scored.predicted.tolist() == [0] * (len(EDGE_CASE_ROWS) + 1) + [1]
    assert scored.score.between(0, 1).all()


def test_handles_empty_input(spark):
    scorer = ToxicityScorer.fit(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert scorer.curve == ToxicityScorer().curve
    assert rows(scorer.transform(documents(spark, []))) == []
    assert rows(
        scorer.transform(documents(spark, [(1, None)])).select("predicted", "clauses")
    ) == [(0, 0)]


def test_held_out_accuracy(spark, medium_dir):
    scored = to_indexed_pandas(queries.toxicity_scores(spark, medium_dir), "doc_id")
    assert scored.predicted.tolist() == (scored.score >= 0.7).tolist()
    held_out = (
        brute_force.read(medium_dir, "labels").join(scored, "doc_id").query("held_out")
    )
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().min() > 0.85
