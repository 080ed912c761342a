"""Toxicity scoring with a weighted finite-state grammar of abusive clauses.

Tokens are tagged using a lexicon, the grammar assigns a weight to each clause, and a logistic model converts a text's
clause weights to a probability. Fitting on labelled data in any language extends the lexicon and recalibrates the
model. Scoring takes a single pass over the corpus with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    substring,
    when,
)

from deedworth.llm.abuse_grammar import ENGLISH_LEXICON, Tag, clause_grammar
from deedworth.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from deedworth.llm.columns import map_text, struct_array
from deedworth.llm.tables import sample_labelled_docs, materialise
from deedworth.llm.text import (
    WORD_SEPARATOR,
    code_points,
    from_utf8,
    is_word_character,
    pad_with_spaces,
    translate,
)
from deedworth.llm.transducers import ArcTable
from deedworth.sources.files import read_json, write_json

# Punctuation grouped by role. A quotation mark not followed by a word is a closing quote and ends the clause.
_STOPS = ".!?;\n。！？"
_PAUSES = ",:–—，："
_QUOTES = '"“”„«»'
_APOSTROPHES = "'’"
_STOP, _PAUSE, _QUOTE, _APOSTROPHE = map(ord, ".,\"'")
_PUNCTUATION = {chr(_STOP): Tag.STOP, chr(_PAUSE): Tag.PAUSE, chr(_QUOTE): Tag.QUOTE}

_STEM_LENGTHS = range(4, 10)
# Candidate term thresholds: the fraction of occurrences in toxic texts, and the log-likelihood ratio against chance.
_MIN_PRECISION, _MIN_EVIDENCE = 0.8, 10.0
# Number of insults needed to cover a toxic text. A new term's gain must exceed what any single text can contribute.
_ENOUGH_INSULTS = 2
_PRIOR_STRENGTH = 0.1
_FINDINGS_SCHEMA = (
    "score double, clauses bigint, weight double, worst_weight double, words bigint"
)


def _build_seed_lexicon() -> dict[str, Tag]:
    return {
        word: tag for tag, words in ENGLISH_LEXICON.items() for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityScorer:
    """Grammar-based toxicity scorer that defaults to a small English seed lexicon.

    ``lexicon`` tags whole words. Words that extend a prefix in ``insult_stems`` are tagged as insults. ``curve`` holds
    the intercept and the coefficients for total clause weight, maximum clause weight and match density.
    """

    lexicon: Mapping[str, Tag] = field(default_factory=_build_seed_lexicon)
    insult_stems: tuple[str, ...] = ()
    curve: tuple[float, ...] = (-4.0, 3.0, 1.0, 2.0)
    grammar: ArcTable = field(default_factory=clause_grammar, repr=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        *,
        max_rows: int = 12_000,
        max_bytes: int = 2**25,
    ) -> "ToxicityScorer":
        """Fit a scorer to the binary ``label`` column of ``labels``.

        Samples at most ``max_rows`` untruncated texts totalling at most ``max_bytes``. Returns the unfitted scorer
        unless the sample contains both classes.
        """
        sample = sample_labelled_docs(docs, labels, label, max_rows, max_bytes)
        words = sample.select(
            "draw",
            "label",
            explode(map_text(_tokenise, "array<string>", "text")).alias("word"),
        )
        word_counts = materialise(
            words.groupBy("draw", "label", "word").count(), "word-uses"
        )
        label_counts = dict(word_counts.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return cls()

        terms = _select_covering_terms(
            _count_candidate_terms(
                word_counts, label_counts[1] / sum(label_counts.values())
            )
        )
        insults = {term: Tag.INSULT for term in terms if not term.endswith("*")}
        stems = tuple(term[:-1] for term in terms if term.endswith("*"))
        # Targets, intents and similar words are also common in toxic texts, but must keep their original tags.
        fixed_tags = {
            word: tag
            for word, tag in _build_seed_lexicon().items()
            if tag != Tag.SLIGHT
        }
        scorer = cls(_build_seed_lexicon() | insults | fixed_tags, stems)

        scored = sample.select(
            "draw", "label", scorer.assess("text").alias("found")
        ).select("draw", "label", "found.*")
        scored = scored.toArrow().sort_by("draw")
        features = _build_calibration_features(
            *(scored[name].to_numpy() for name in ("weight", "worst_weight", "words"))
        )
        return replace(
            scorer,
            curve=_fit_logistic_regression(
                features, scored["label"].to_numpy(), np.array(scorer.curve)
            ),
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``clauses`` (match count), ``weight``, ``worst_weight`` and ``words``.

        Null or empty text gets the same low baseline score as any other text with no matches.
        """
        return map_text(self._assess, _FINDINGS_SCHEMA, text, size=2**18)

    def matches(self, text: Column | str) -> Column:
        """Return the matched clauses in text order, as structs of ``clause`` (the joined tokens) and ``weight``.

        The array is empty if the text is null or has no matches.
        """
        return map_text(
            self._matches,
            "array<struct<clause string, weight double>>",
            text,
            size=2**18,
        )

    def transform(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add or replace ``score``, ``predicted`` (1 if ``score >= threshold``) and ``clauses``, keeping all rows."""
        assessment = self.assess("text")
        predicted = (assessment["score"] >= threshold).cast("int")
        return docs.withColumns(
            {
                "score": assessment["score"],
                "predicted": predicted,
                "clauses": assessment["clauses"],
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon, stems and coefficients to a new, human-editable JSON file."""
        lexicon = {word: tag.name for word, tag in self.lexicon.items()}
        write_json(
            spark,
            path,
            {
                "lexicon": lexicon,
                "insult_stems": self.insult_stems,
                "curve": self.curve,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityScorer":
        """Load a saved scorer."""
        saved = read_json(spark, path)
        lexicon = {word: Tag[name] for word, name in saved["lexicon"].items()}
        return cls(lexicon, tuple(saved["insult_stems"]), tuple(saved["curve"]))

    def _tag(self, tokens: pa.Array) -> np.ndarray:
        tag_by_token = {**self.lexicon, **_PUNCTUATION}
        encoded = tokens.dictionary_encode()
        indices = (
            pc.index_in(encoded.dictionary, pa.array(tag_by_token, tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        tags = np.array([*tag_by_token.values(), Tag.OTHER], np.int8)[indices]
        for length in {len(stem) for stem in self.insult_stems}:
            stems = pc.utf8_slice_codeunits(encoded.dictionary, 0, length)
            is_insult_stem = pc.is_in(stems, pa.array(self.insult_stems, tokens.type))
            tags[
                (indices < 0)
                & np.asarray(
                    pc.and_(is_insult_stem, pc.not_equal(stems, encoded.dictionary))
                )
            ] = Tag.INSULT
        return tags[encoded.indices.to_numpy()]

    def _weigh(self, tokens: pa.ListArray) -> tuple[Ragged, Ragged, Ragged]:
        """Return the tags per text, the matched clause weights per text, and the token indices per matched clause."""
        tags = Ragged(
            self._tag(tokens.values), tokens.offsets.to_numpy().astype(np.int64)
        )
        is_clause_start = np.append(True, tags.values == Tag.STOP)
        is_clause_start[tags.offsets] = True
        clauses = Ragged(tags.values, np.flatnonzero(is_clause_start))
        # Clauses without one of these trigger tags have zero weight, so skip running the grammar on them.
        trigger_indices = np.flatnonzero(
            np.isin(tags.values, [Tag.INSULT, Tag.SLIGHT, Tag.VIOLENCE, Tag.MENACE])
        )
        candidates = np.unique(
            np.searchsorted(clauses.offsets, trigger_indices, side="right") - 1
        )
        weights = self.grammar.path_weights(clauses.take(candidates))

        starts = clauses.offsets[candidates[weights > 0]]
        lengths = clauses.lengths[candidates[weights > 0]]
        weights_by_text = Ragged(
            weights[weights > 0], np.searchsorted(starts, tags.offsets)
        )
        return (
            tags,
            weights_by_text,
            Ragged(concat_ranges(starts, lengths), lengths_to_offsets(lengths)),
        )

    def _matches(self, texts: pa.Array) -> pa.Array:
        tokens = _tokenise(texts)
        _, weights_by_text, indices = self._weigh(tokens)
        clauses = pa.ListArray.from_arrays(
            indices.offsets.astype(np.int32), tokens.values.take(indices.values)
        )
        matches = struct_array(
            clause=pc.binary_join(clauses, " "), weight=weights_by_text.values
        )
        return pa.ListArray.from_arrays(
            weights_by_text.offsets.astype(np.int32), matches
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        tags, weights_by_text, _ = self._weigh(_tokenise(texts))
        total_weight = weights_by_text.sums()
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, weights_by_text.owners, weights_by_text.values)
        word_counts = tags.where(
            ~np.isin(tags.values, list(_PUNCTUATION.values()))
        ).lengths
        score = _sigmoid(
            _build_calibration_features(total_weight, max_weight, word_counts)
            @ self.curve
        )
        return struct_array(
            score=score,
            clauses=weights_by_text.lengths,
            weight=total_weight,
            worst_weight=max_weight,
            words=word_counts,
        )


def _to_symbol(character: str) -> int:
    if is_word_character(character):
        return ord(character.lower()[0])
    punctuation = {
        _STOPS: _STOP,
        _PAUSES: _PAUSE,
        _QUOTES: _QUOTE,
        _APOSTROPHES: _APOSTROPHE,
    }
    return next(
        (symbol for group, symbol in punctuation.items() if character in group),
        WORD_SEPARATOR,
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words and the tokens ``.`` (clause end), ``,`` (pause) and ``"`` (opening quote)."""
    points = code_points(pad_with_spaces(texts))
    symbols = translate(points.values, _to_symbol)
    quote_indices = np.flatnonzero((symbols == _QUOTE) | (symbols == _APOSTROPHE))
    after_letter = symbols[quote_indices - 1] > _STOP
    before_letter = symbols[quote_indices + 1] > _STOP
    as_quote = np.where(before_letter, _QUOTE, _STOP)
    as_apostrophe = np.where(after_letter & before_letter, _APOSTROPHE, WORD_SEPARATOR)
    symbols[quote_indices] = np.where(
        symbols[quote_indices] == _QUOTE, as_quote, as_apostrophe
    )

    # A value is part of a letter if and only if it exceeds the full stop, for both UTF-8 bytes and code points.
    data = np.frombuffer(symbols.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_indices = np.flatnonzero(data)
    token_offsets = np.append(
        np.flatnonzero(_is_token_start(data)[byte_indices]), len(byte_indices)
    )
    tokens = from_utf8(Ragged(data[byte_indices], token_offsets)).cast(pa.string())
    text_offsets = np.searchsorted(
        np.flatnonzero(_is_token_start(symbols)), points.offsets
    )
    return pa.ListArray.from_arrays(text_offsets.astype(np.int32), tokens)


def _is_token_start(symbols: np.ndarray) -> np.ndarray:
    in_word = (symbols > _STOP) | (symbols == _APOSTROPHE)
    return (symbols != WORD_SEPARATOR) & ~(in_word & np.roll(in_word, 1))


def _count_candidate_terms(word_counts: DataFrame, toxic_rate: float) -> pa.Table:
    """Count occurrences per sampled text of each word or ``stem*`` strongly associated with toxic texts."""
    word = col("word")
    stems = [
        when(F.length(word) > size, concat(substring(word, 1, size), lit("*")))
        for size in _STEM_LENGTHS
    ]
    term = explode(array_compact(array(word, *stems))).alias("term")
    toxic_count = col("toxic")
    text_count = col("texts")
    by_word = word_counts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    by_term = (
        by_word.select(term, toxic_count, text_count)
        .groupBy("term")
        .sum()
        .toDF("term", "toxic", "texts")
    )
    log_likelihood_ratio = sum(
        coalesce(count * log(count / text_count / base_rate), lit(0.0))
        for count, base_rate in (
            (toxic_count, toxic_rate),
            (text_count - toxic_count, 1 - toxic_rate),
        )
    )
    candidates = by_term.where(
        (toxic_count >= max(_MIN_PRECISION, toxic_rate) * text_count)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    # The sample size bounds both the broadcast table and the collected result.
    term_counts = word_counts.select("draw", "label", "count", term).join(
        broadcast(candidates.select("term")), "term"
    )
    return (
        term_counts.groupBy("term", "draw", "label")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )


def _select_covering_terms(term_counts: pa.Table) -> list[str]:
    """Select terms by greedy set cover over the toxic texts.

    This excludes benign words that only recur in near-duplicates of a toxic text. Ties go to the most specific term,
    and no word is matched by more than one selected term.
    """
    terms = sorted(
        term_counts["term"].unique().to_pylist(),
        key=lambda term: (term.endswith("*"), -len(term), term),
    )
    term_ids = pc.index_in(term_counts["term"], pa.array(terms, pa.string())).to_numpy()
    _, text_ids = np.unique(term_counts["draw"].to_numpy(), return_inverse=True)
    counts = np.minimum(term_counts["count"].to_numpy(), _ENOUGH_INSULTS)
    is_toxic = term_counts["label"].to_numpy() == 1
    remaining = np.full(len(text_ids), _ENOUGH_INSULTS)
    selected = []
    while len(selected) < len(terms):
        coverage = np.minimum(counts, remaining[text_ids])
        gains = np.bincount(term_ids, np.where(is_toxic, coverage, -counts))
        if gains.max() <= _ENOUGH_INSULTS:
            break
        selected.append(terms[gains.argmax()])
        is_best_term = term_ids == gains.argmax()
        remaining[text_ids[is_best_term]] -= coverage[is_best_term]
        overlaps = np.array(
            [
                _term_covers(term, selected[-1]) or _term_covers(selected[-1], term)
                for term in terms
            ]
        )
        counts = np.where(overlaps[term_ids], 0, counts)
    return selected


def _term_covers(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term


def _build_calibration_features(
    total_weight: np.ndarray, max_weight: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build the logistic model's feature matrix. Adding 20 to the word count smooths the density of short texts."""
    return np.column_stack(
        [
            np.ones(len(total_weight)),
            np.log1p(total_weight),
            np.log1p(max_weight),
            np.sqrt(total_weight / (word_counts + 20)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularisation towards ``prior``, using clipped Newton steps."""
    coefficients = prior.copy()
    for _ in range(100):
        fitted = _sigmoid(features @ coefficients)
        gradient = features.T @ (fitted - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * fitted * (1 - fitted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
