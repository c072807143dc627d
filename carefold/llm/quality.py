"""Document quality classification with positive-unlabelled (PU) learning, which needs no negative labels.

Trusted documents are the positives, and the web corpus is an unlabelled mix of both classes. The
class prior, the fraction of positives in that mix, is estimated first (Garg et al., 2021). The model
then minimises the non-negative unbiased risk of Kiryo et al. (2017).

The features are text shape statistics, hashed character n-grams, and the rate of n-grams unseen in
trusted documents. The model must recognise gibberish even if the crawl contains none, so a few
trusted texts are added to the unlabelled set with their letters scrambled.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from carefold.llm.arrays import (
    from_binary,
    sizes_to_segment_ids,
    apply_text_udf,
    ranges,
    run_offsets,
    segment_sums,
)
from carefold.llm.letter_grams import (
    NUM_HASHED_FEATURES,
    Lexicon,
    fit_lexicon,
    randomize_letters,
)
from carefold.llm.training import (
    Adam,
    collect_bounded_sample,
    sample_documents,
    sigmoid,
)
from carefold.llm.words import rolling_hashes, split_words
from carefold.runtime.scratch import staged

# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"-()",
    "symbols": b"!#$%&*+/<=>?@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
FEATURES = (
    "log_words",
    "log_word_length",
    *_CHARACTER_CLASSES,
    "words_without_letters",
    "shouted_words",
    "doubled_words",
    "repeated_trigrams",
    "unfamiliar_grams",
)
"""Names of the features that are centred and scaled. Hashed features may follow them in a feature vector."""

MAX_EXAMPLES = 20_000

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_L2_PENALTY = 0.001
_TOLERANCE = 0.02
_RANKING_PENALTY = 0.01
_RANKING_STEPS = 100
_SPLITS = 5
_BOUND_WIDTH = 2
_ROW_SHIFT = np.uint64(40)
_UNLABELLED_PER_SCRAMBLED = 12

log = logging.getLogger(__name__)


def _count_distinct_per_row(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    keys = np.sort(rows.astype(np.uint64) << _ROW_SHIFT | hashes >> (64 - _ROW_SHIFT))
    return np.bincount(
        (keys[run_offsets(keys)[:-1]] >> _ROW_SHIFT).astype(np.int64), minlength=n_rows
    )


def extract_shape_features(texts: pa.Array) -> np.ndarray:
    """Compute all but the last of ``FEATURES`` over each full text. Null texts are treated as empty."""
    texts = texts.fill_null("")
    words, (text_bytes, offsets) = split_words(texts), from_binary(texts, np.uint8)
    class_lookup = np.full(256, len(_CHARACTER_CLASSES), dtype=np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        class_lookup[list(characters)] = class_id
    class_ids = class_lookup[text_bytes]
    class_counts = [
        np.diff(np.flatnonzero(class_ids == class_id).searchsorted(offsets))
        for class_id in range(class_lookup.max())
    ]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(words.counts, 1)

    def average_vocab_feature(values: pa.Array) -> np.ndarray:
        return average_over_words(values.to_numpy(zero_copy_only=False)[words.codes])

    repeats_previous = np.ones(len(words.codes), dtype=bool)
    repeats_previous[
        run_offsets(sizes_to_segment_ids(words.counts), words.codes)[:-1]
    ] = False
    n_trigrams = np.maximum(words.counts - 2, 0)
    hashes = rolling_hashes(words.codes.astype(np.uint64), 3)[
        ranges(words.offsets[:-1], n_trigrams)
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_vocab_feature(pc.utf8_length(words.vocabulary))),
            *(class_counts / np.maximum(np.diff(offsets), 1)),
            average_vocab_feature(
                pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]"))
            ),
            average_vocab_feature(pc.utf8_is_upper(words.vocabulary)),
            average_over_words(repeats_previous),
            (
                n_trigrams
                - _count_distinct_per_row(
                    sizes_to_segment_ids(n_trigrams), hashes, len(texts)
                )
            )
            / np.maximum(n_trigrams, 1),
        ]
    )


def _build_design_matrix(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Split each named feature into deviations above and below its centre, so that either can lower the score."""
    deviation, hashed = np.hsplit(features - centre, [len(FEATURES)])
    deviation = np.arcsinh(deviation / scale[: len(FEATURES)])
    return np.column_stack(
        [
            np.ones(len(features)),
            np.maximum(deviation, 0),
            np.maximum(-deviation, 0),
            hashed,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``prior`` is the estimated fraction of positives in the unlabelled data."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float
    lexicon: Lexicon = field(default_factory=Lexicon)

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text from 0 to 1 by how likely it is to be high quality.

        The score depends only on the text, so duplicate rows get the same score. Null or blank texts
        have no training value and score 0. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return apply_text_udf(self._score, "double", make_valid_utf8(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        features = np.column_stack(
            [extract_shape_features(texts), self.lexicon.features(texts)]
        )
        has_words = features[:, FEATURES.index("log_words")] > 0
        return pa.array(
            has_words
            * sigmoid(
                _build_design_matrix(features, self.centre, self.spread) @ self.weights
            )
        )


def _descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    penalty: float,
    steps: int,
) -> np.ndarray:
    weights = np.zeros(n_weights)
    is_penalised = np.arange(n_weights) > 0
    optimiser = Adam([weights])
    for step in range(steps):
        optimiser.step(
            [gradient_fn(weights) + penalty * is_penalised * weights],
            [_LEARNING_RATE * (1 - step / steps)],
        )
    return weights


def _sigmoid_loss_and_gradient(
    examples: np.ndarray, weights: np.ndarray, sign: int
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient, labelling all examples positive (+1) or negative (-1)."""
    losses = sigmoid(-sign * (examples @ weights))
    return losses.mean(), -sign * (losses * (1 - losses)) @ examples / len(examples)


def _logistic_gradient(
    examples: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    return (sigmoid(examples @ weights) - label) @ examples / len(examples)


def _best_bin_estimate(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from a single split of the examples, using best-bin estimation.

    A positive-versus-unlabelled classifier scores the examples with two-fold cross-fitting. The
    top-scoring bin is almost entirely positive, so the fraction of unlabelled examples that fall in it,
    divided by the fraction of positives that do, estimates the prior. The bin's threshold is chosen
    to minimise the upper confidence bound on that ratio.
    """

    def fit_and_score(train_fold: int) -> tuple[np.ndarray, np.ndarray]:
        train_positives = positives[train_fold::2]
        train_unlabelled = unlabelled[train_fold::2]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            return _logistic_gradient(train_positives, weights, 1) + _logistic_gradient(
                train_unlabelled, weights, 0
            )

        weights = _descend(
            compute_gradient, positives.shape[1], _RANKING_PENALTY, _RANKING_STEPS
        )
        return (
            positives[1 - train_fold :: 2] @ weights,
            unlabelled[1 - train_fold :: 2] @ weights,
        )

    pos_scores, unl_scores = (
        np.sort(np.concatenate(scores))
        for scores in zip(fit_and_score(0), fit_and_score(1), strict=True)
    )
    pos_tail, unl_tail = (
        1 - np.searchsorted(scores, pos_scores) / len(scores)
        for scores in (pos_scores, unl_scores)
    )
    best_bin = np.argmin(
        (unl_tail + _BOUND_WIDTH * (len(pos_scores) ** -0.5 + len(unl_scores) ** -0.5))
        / pos_tail
    )
    return float(unl_tail[best_bin] / pos_tail[best_bin])


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Return the median best-bin estimate over several random splits, since a single split can be noisy."""
    permute = np.random.default_rng(0).permutation
    return float(
        np.median(
            [
                _best_bin_estimate(permute(positives), permute(unlabelled))
                for _ in range(_SPLITS)
            ]
        )
    )


def non_negative_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of ``prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))``.

    The second term estimates the risk on the unobserved negatives. A negative estimate indicates
    overfitting, so the step increases it instead. As in the paper, a small tolerance applies. It roughly
    matches the prior's estimation error, which would otherwise stop the negatives' scores from decreasing.
    """
    (unl_risk, unl_grad), (pos_risk, pos_grad) = _sigmoid_loss_and_gradient(
        unlabelled, weights, -1
    ), _sigmoid_loss_and_gradient(positives, weights, -1)
    if unl_risk - prior * pos_risk < -_TOLERANCE:
        return prior * pos_grad - unl_grad
    return (
        prior * _sigmoid_loss_and_gradient(positives, weights, 1)[1]
        + unl_grad
        - prior * pos_grad
    )


def fit_quality_model(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None = None,
    scrambled: np.ndarray | None = None,
) -> QualityModel:
    """Fit a model on rows of ``FEATURES``.

    With fewer than two positive or two unlabelled examples, training is skipped and non-blank texts score 0.5.
    """
    if min(len(positives), len(unlabelled)) < 2:
        log.warning(
            "too few trusted or unlabelled documents: every text with a word gets the quality score 0.5"
        )
        n_features = positives.shape[1]
        return QualityModel(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros(1 + len(FEATURES) + n_features),
            0.5,
        )
    centre = np.median(positives, axis=0)
    scale = unlabelled.std(axis=0) + 0.05
    positives = _build_design_matrix(positives, centre, scale)
    unlabelled = _build_design_matrix(unlabelled, centre, scale)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    augmented = (
        unlabelled
        if scrambled is None
        else np.vstack([unlabelled, _build_design_matrix(scrambled, centre, scale)])
    )
    gradient_fn = partial(
        non_negative_gradient,
        positives,
        augmented,
        prior * len(unlabelled) / len(augmented),
    )
    return QualityModel(
        centre,
        scale,
        _descend(gradient_fn, augmented.shape[1], _L2_PENALTY, _TRAINING_STEPS),
        prior,
    )


def train_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train on a random sample of up to ``max_examples`` rows from each of two ``doc_id, text`` DataFrames.

    Features are computed on the executors, and only the features are collected. ``prior`` is estimated
    if not provided. Other columns are ignored, and rows are not deduplicated.
    """

    def collect_features(
        docs: DataFrame,
        max_rows: int,
        sample_seed: int,
        is_trusted: bool = False,
        scramble: bool = False,
    ) -> np.ndarray:
        n_features = len(FEATURES) + NUM_HASHED_FEATURES

        def extract_features(texts: pa.Array) -> pa.Array:
            texts = randomize_letters(texts) if scramble else texts
            features = np.column_stack(
                [extract_shape_features(texts), lexicon.features(texts, is_trusted)]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * n_features,
                features.astype(np.float32).ravel(),
            )

        sample = collect_bounded_sample(
            docs,
            apply_text_udf(extract_features, "array<float>", make_valid_utf8("text")),
            max_rows,
            sample_seed,
        )
        return sample.flatten().to_numpy().astype(float).reshape(-1, n_features)

    with staged(
        sample_documents(positives.select("doc_id", "text"), max_examples, seed)
    ) as trusted_docs:
        lexicon = fit_lexicon(trusted_docs)
        unlabelled_features = collect_features(unlabelled, max_examples, seed + 1)
        scrambled_features = collect_features(
            trusted_docs,
            len(unlabelled_features) // _UNLABELLED_PER_SCRAMBLED,
            seed + 2,
            scramble=True,
        )
        model = fit_quality_model(
            collect_features(trusted_docs, max_examples, seed, is_trusted=True),
            unlabelled_features,
            prior,
            scrambled_features,
        )
    return replace(model, lexicon=lexicon)
