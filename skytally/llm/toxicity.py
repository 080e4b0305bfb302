"""Detect toxic passages as maximal scoring segments of token log-odds, and use them to score documents.

Each token is scored by its log-odds in toxic versus clean text, smoothed with a Dirichlet prior. Neutral tokens score
slightly below zero, so toxic passages form high-scoring segments at any position and are not diluted by long clean
text around them. An extreme value distribution, fitted to clean documents, gives the surprisal (negative log p-value)
of a segment for the text's length. A document's evidence is the sum of its segments' surprisals.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import run_bounds
from skytally.llm.frames import (
    map_chunks,
    share,
    store,
    make_text_udf,
    utf8,
    with_struct_fields,
)
from skytally.llm.segments import ExtremeValues, Segment, find_maximal_segments
from skytally.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_strings,
    shingle_sets,
    split_words,
)
from skytally.sizing import prepare_for_skew_join
from skytally.workspace import scratch_scope

NUM_FOLDS = 3
STEM_BYTES = 5
MIN_DRIFT = 0.005
_FAMILY_KEYS = 4
_FAMILY_SHINGLE_WORDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]
_SCORE_SCHEMA = """struct<
    score: double, evidence: double,
    passages: array<struct<start: long, stop: long, log_odds: double, p_value: double>>
>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a toxicity model.

    `max_examples` caps the number of labelled documents, which are sampled by a hash of their id. `prior` is the
    Dirichlet prior's weight per word, split between the classes in the proportions of the words with the same stem.

    A word enters the lexicon if its absolute log-odds are at least `min_log_odds` and its log-likelihood ratio against
    the null hypothesis of no class difference is at least `min_evidence`. If its stem meets that threshold, the word
    only needs `min_evidence_with_stem`, which admits rare variants of a common slur. The top `max_tokens` words by
    log-likelihood ratio are selected. All other words are pooled into one background token.
    """

    max_examples: int = 100_000
    max_tokens: int = 200_000
    prior: float = 1.0
    min_log_odds: float = 1.5
    min_evidence: float = 8.0
    min_evidence_with_stem: float = 1.5


class Lexicon(NamedTuple):
    """Per-word log-odds, keyed by the sorted word `hashes`, with a `background` value for out-of-vocabulary words."""

    hashes: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(
        self, words: TokenizedTexts, vocabulary_hashes: np.ndarray
    ) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text."""
        vocabulary_scores = np.full(len(words.vocabulary), self.background)
        in_lexicon = np.isin(vocabulary_hashes, self.hashes)
        vocabulary_scores[in_lexicon] = self.log_odds[
            np.searchsorted(self.hashes, vocabulary_hashes[in_lexicon])
        ]
        scores = vocabulary_scores[words.ids]
        return [
            find_maximal_segments(scores[start:stop])
            for start, stop in pairwise(words.bounds.tolist())
        ]


class ToxicityModel(NamedTuple):
    """A fitted toxicity model. The log-odds of a document being toxic are `intercept` + `slope` * evidence."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` that have a label in `labels` (doc_id, toxic 0 or 1).

    Duplicates and near-duplicates are downweighted to count as one example; otherwise the neutral words of a heavily
    duplicated toxic page would appear toxic. Calibration scores each example with an out-of-fold lexicon.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. If either
    class has no examples, no token is toxic and all texts get the same score.
    """
    with scratch_scope():
        examples = _build_weighted_examples(docs, labels, config.max_examples)
        counts = _aggregate_word_counts(examples)
        totals = (
            counts.agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                    for name in _COUNT_COLUMNS
                )
            )
            .first()
            .asDict()
        )
        all_folds = set(range(NUM_FOLDS))
        out_of_fold_lexicons = [
            _build_lexicon(counts, totals, all_folds - {fold}, config)
            for fold in range(NUM_FOLDS)
        ]
        return ToxicityModel(
            _build_lexicon(counts, totals, all_folds, config),
            *_calibrate(examples, out_of_fold_lexicons),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score`` (the probability of being toxic), ``evidence`` and the toxic ``passages`` to `docs`.

    A passage is (start, stop, log_odds, p_value), with UTF-8 byte offsets and an exclusive stop. It is included if its
    p-value, the probability of a segment scoring as high in clean text of that length, is at most `significance`.
    Only the text is used, so null ids and duplicate rows have no effect. A null or empty text has zero evidence and
    gets the lowest score.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: _score_texts(texts, broadcast_model.value, significance),
        _SCORE_SCHEMA,
    )
    return with_struct_fields(docs, score_udf(utf8()))


def _score_texts(
    texts: pa.Array, model: ToxicityModel, significance: float
) -> list[tuple]:
    words, hashes = _tokenize(texts)
    results = []
    for segments, (start, stop) in zip(
        model.lexicon.segments(words, hashes), pairwise(words.bounds.tolist())
    ):
        surprisals = (
            model.chance.surprise(
                [segment.score for segment in segments], stop - start
            ).tolist()
            if segments
            else []
        )
        passages = [
            (
                words.starts[start + segment.first],
                words.stops[start + segment.last],
                segment.score,
                p_value,
            )
            for segment, surprisal in zip(segments, surprisals)
            if (p_value := math.exp(-surprisal)) <= significance
        ]
        evidence = math.fsum(surprisals)
        results.append(
            (_sigmoid(model.intercept + model.slope * evidence), evidence, passages)
        )
    return results


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized `texts` and the hashes of their vocabulary."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return words, hash_strings(words.vocabulary).view(np.int64)


def _build_weighted_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample training examples as (text, toxic, weight, fold), weighted by inverse near-duplicate cluster size.

    A text's cluster (``family``) is the largest set of examples that share one of its smallest shingle hashes.
    Both broadcast tables have at most `max_examples` rows.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    # Downsample first, or every partition would send its top `max_examples` rows to the task that applies the limit.
    id_hash = F.xxhash64("doc_id")
    sample_modulus = max(1, valid_labels.count() // (2 * max_examples))
    downsampled = (
        valid_labels.filter(id_hash % sample_modulus == 0)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = downsampled.orderBy(id_hash).limit(max_examples)

    def compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles[:_FAMILY_KEYS].view(np.int64)
            for shingles in shingle_sets(texts, _FAMILY_SHINGLE_WORDS)
        ]

    labelled = docs.select("doc_id", utf8()).join(F.broadcast(sampled_labels), "doc_id")
    examples = store(
        labelled.withColumn(
            "families", make_text_udf(compute_minhash_keys, "array<long>")("text")
        )
    )

    members = examples.select(
        "doc_id", "toxic", F.explode_outer("families").alias("family")
    )
    members = members.select("doc_id", F.xxhash64("family", "toxic").alias("family"))
    with_cluster_size = members.join(
        prepare_for_skew_join(members.groupBy("family").count(), "family"), "family"
    )
    largest_clusters = with_cluster_size.groupBy("doc_id").agg(
        F.max(F.struct("count", "family")).alias("largest")
    )
    fold = F.pmod("largest.family", F.lit(NUM_FOLDS))
    weights = store(
        largest_clusters.select(
            "doc_id", (1 / F.col("largest.count")).alias("weight"), fold.alias("fold")
        )
    )
    return examples.join(F.broadcast(weights), "doc_id").select(
        "text", "toxic", "weight", "fold"
    )


def _aggregate_word_counts(examples: DataFrame) -> DataFrame:
    """Return each word's weighted document frequency by fold and label, with its stem's totals in ``stem``."""
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    partial_counts = map_chunks(
        examples,
        _count_document_frequencies,
        ", ".join(["word long, root long", *(f"{n} float" for n in _COUNT_COLUMNS)]),
    )
    word_counts = store(partial_counts.groupBy("word", "root").agg(*sum_exprs))
    stem_counts = word_counts.groupBy("root").agg(F.struct(*sum_exprs).alias("stem"))
    return store(
        word_counts.join(prepare_for_skew_join(stem_counts, "root"), "root").drop(
            "root"
        )
    )


def _count_document_frequencies(chunk: pa.RecordBatch) -> dict:
    """Count each word at most once per document, so a single spam page cannot make a word toxic."""
    words, hashes = _tokenize(chunk["text"])
    token_doc_idx = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
    word_doc_keys = np.sort(words.ids.astype(np.int64) * len(chunk) + token_doc_idx)
    word_idx, doc_idx = np.divmod(
        word_doc_keys[run_bounds(word_doc_keys)[:-1]], len(chunk)
    )
    flat_idx = (2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy())[
        doc_idx
    ] * len(hashes) + word_idx
    sums = np.bincount(
        flat_idx, chunk["weight"].to_numpy()[doc_idx], len(_COUNT_COLUMNS) * len(hashes)
    ).astype(np.float32)
    stem_hashes = hash_strings(pc.binary_slice(words.vocabulary, 0, STEM_BYTES)).view(
        np.int64
    )
    return {
        "word": hashes,
        "root": stem_hashes,
        **dict(zip(_COUNT_COLUMNS, sums.reshape(len(_COUNT_COLUMNS), len(hashes)))),
    }


def _build_lexicon(
    counts: DataFrame, totals: dict[str, float], folds: set[int], config: TrainingConfig
) -> Lexicon:
    def sum_over_folds(get_count: Callable[[str], Column | float]) -> list:
        return [
            sum(get_count(f"{label}_{fold}") for fold in folds)
            for label in ("toxic", "clean")
        ]

    total_toxic, total_clean = sum_over_folds(totals.get)
    if not (total_toxic and total_clean):
        return Lexicon(np.empty(0, np.int64), np.empty(0), -MIN_DRIFT)
    base_rate = total_toxic / (total_toxic + total_clean)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    def posterior(
        toxic: Column | float, clean: Column | float, prior_rate: Column | float
    ) -> Column | float:
        """Return the smoothed fraction of a token's occurrences that are toxic."""
        return (toxic + config.prior * prior_rate) / (toxic + clean + config.prior)

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        classes = (toxic, base_rate), (clean, 1 - base_rate)
        return sum(
            F.when(n > 0, n * F.log(n / ((toxic + clean) * expected))).otherwise(0.0)
            for n, expected in classes
        )

    word_counts = sum_over_folds(F.col)
    stem_counts = sum_over_folds(F.col("stem").getField)
    stem_rate = posterior(*stem_counts, base_rate)
    word_rate = posterior(*word_counts, stem_rate)
    log_odds = F.log(word_rate) - F.log1p(-word_rate) - base_log_odds
    has_stem_support = (log_likelihood_ratio(*stem_counts) >= config.min_evidence) & (
        (stem_rate > base_rate) == (word_rate > base_rate)
    )
    threshold = F.when(has_stem_support, config.min_evidence_with_stem).otherwise(
        config.min_evidence
    )
    candidates = counts.filter(
        (log_likelihood_ratio(*word_counts) >= threshold)
        & (F.abs(log_odds) >= config.min_log_odds)
    )
    top_words = (
        candidates.orderBy(log_likelihood_ratio(*word_counts).desc(), "word")
        .limit(config.max_tokens)
        .select("word", log_odds, *word_counts)
    )
    hashes, scores, toxic, clean = (
        column.to_numpy() for column in top_words.toArrow().sort_by("word").columns
    )

    pooled_rate = posterior(
        max(total_toxic - toxic.sum(), 0), max(total_clean - clean.sum(), 0), base_rate
    )
    return Lexicon(
        hashes,
        scores,
        min(math.log(pooled_rate / (1 - pooled_rate)) - base_log_odds, -MIN_DRIFT),
    )


def _calibrate(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> tuple[ExtremeValues, float, float]:
    """Fit the null distribution of clean-text segment scores, and the intercept and slope mapping evidence to probability."""
    broadcast_lexicons = share(examples.sparkSession, out_of_fold_lexicons)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        words, hashes = _tokenize(chunk["text"])
        fold_segments = [
            lexicon.segments(words, hashes) for lexicon in broadcast_lexicons.value
        ]
        scores = [
            [segment.score for segment in fold_segments[fold][i]]
            for i, fold in enumerate(chunk["fold"].to_pylist())
        ]
        return {
            "toxic": chunk["toxic"],
            "weight": chunk["weight"],
            "length": np.diff(words.bounds),
            "scores": scores,
        }

    scored = store(
        map_chunks(
            examples,
            score_chunk,
            "toxic int, weight double, length long, scores array<double>",
        )
    )
    broadcast_lexicons.destroy()
    metrics = (
        F.col("length"),
        F.size("scores"),
        F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score),
    )
    sums = (
        scored.filter(F.col("toxic") == 0)
        .agg(*(F.sum(F.col("weight") * metric) for metric in metrics))
        .first()
    )
    null_distribution = ExtremeValues.fit(*(total or 0.0 for total in sums))

    @F.arrow_udf("double")
    def compute_evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(scores.to_pylist(), lengths.to_pylist())
        return pa.array(
            [null_distribution.surprise(*row).sum() for row in rows], pa.float64()
        )

    # Bin the evidence on a log scale, so at most a few thousand distinct values are collected.
    binned_evidence = F.expm1(F.round(F.log1p(compute_evidence("scores", "length")), 2))
    observations = scored.select(binned_evidence.alias("level"), "toxic", "weight")
    return null_distribution, *_fit_logistic(
        observations.groupBy("level", "toxic").agg(F.sum("weight")).collect()
    )


def _fit_logistic(
    observations: list[tuple[float, float, float]],
) -> tuple[float, float]:
    """Fit a logistic regression to (evidence, label, weight) by Newton's method; return the intercept and slope.

    The slope is clipped to be non-negative. Two pseudo-observations, a nearly clean one with zero evidence and a
    nearly toxic one with high evidence, keep the coefficients finite.
    """
    evidence, labels, weights = np.array(
        [(0.0, 0.05, 1.0), (10.0, 0.95, 1.0), *sorted(observations)]
    ).T
    design = np.column_stack((np.ones(len(evidence)), evidence))

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return weights @ (np.logaddexp(0, log_odds) - labels * log_odds)

    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(design @ coefficients)
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (labels - predicted)))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(20)), key=loss
        )
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))
