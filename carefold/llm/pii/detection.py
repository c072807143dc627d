"""Train the PII span classifier and apply it to whole texts without a shuffle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from carefold.llm.arrays import sizes_to_offsets, apply_text_udf
from carefold.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees
from carefold.llm.pii.features import CONTEXT_CHARS, extract_span_features
from carefold.llm.pii.spans import (
    PREFILTER_PATTERN,
    KINDS,
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    Proposals,
    Span,
    find_candidate_lines,
    find_candidate_spans,
    rule_spans,
)
from carefold.llm.training import collect_bounded_sample, sigmoid
from carefold.runtime.scratch import staged

_SCORING_BATCH_SIZE = 1 << 15
_CALIBRATION_FOLDS = 4
_FALSE_NEGATIVE_COST = 3


class _TextBatch:
    """Concatenated texts and their candidate spans (``proposals``).

    Texts are padded with enough newlines that a span's context window never includes another text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        joined_text = ("\n" * CONTEXT_CHARS).join(["", *texts, ""])
        self._firsts = (
            sizes_to_offsets([len(text) + CONTEXT_CHARS for text in texts])
            + CONTEXT_CHARS
        )
        self.points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        self.proposals = find_candidate_spans(joined_text, self.points)

    def in_texts(self, spans: Proposals) -> Iterator[tuple[int, Span]]:
        """Yield the index of each span's source text, and the span with offsets relative to that text."""
        text_indices = np.searchsorted(self._firsts, spans.starts, side="right") - 1
        bounds = (
            offsets - self._firsts[text_indices]
            for offsets in (spans.starts, spans.ends)
        )
        for text_index, kind_index, start, end in np.column_stack(
            [text_indices, spans.kinds, *bounds]
        ).tolist():
            yield text_index, Span(KINDS[kind_index], start, end)


class _DetectionResult(NamedTuple):
    rule_spans: list[Span]
    spans: list[Span]


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _resolve_overlaps(
    text: str, scored_spans: list[tuple[float, Span]]
) -> _DetectionResult:
    """Keep all rule spans, and resolve overlapping model spans by highest probability times length.

    A model span may overlap a rule span only if it extends it, and only if both are the same kind or
    the model span is a secret, whose random digits can look like a card number.
    """
    rule_matches = [
        span
        for offset, line in find_candidate_lines(text)
        for span in rule_spans(line, offset)
    ]
    model_spans = []
    rule_labels = np.zeros(len(text), dtype=np.int8)
    model_mask = np.zeros(len(text), dtype=bool)
    for kind, start, end in rule_matches:
        rule_labels[start:end] = KINDS.index(kind) + 1
    for _, span in sorted(
        scored_spans,
        key=lambda entry: (entry[0] * (entry[1].start - entry[1].end), entry[1]),
    ):
        covered_labels = set(rule_labels[span.start : span.end].tolist())
        may_overlap = span.kind == "secret" or covered_labels <= {
            0,
            KINDS.index(span.kind) + 1,
        }
        if (
            0 in covered_labels
            and may_overlap
            and not model_mask[span.start : span.end].any()
        ):
            model_mask[span.start : span.end] = True
            model_spans.append(span)
    return _DetectionResult(
        _sort_spans(rule_matches), _sort_spans(rule_matches + model_spans)
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join(parts) + text[position:]


def _select_candidate_texts(texts: pa.Array) -> dict[int, str]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return dict(
        zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True)
    )


@dataclass(frozen=True)
class Detector:
    """A PII detector: a span classifier, its calibration coefficients, and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def find(self, text: Column | str = "text") -> Column:
        """Return a struct of each text's ``rule_spans`` and all its detected ``spans``, ordered by kind and start.

        The result depends only on the text, so duplicate rows get the same spans. A null or empty text has no spans.
        """
        return apply_text_udf(
            self._find,
            f"struct<rule_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>",
            make_valid_utf8(text),
        )

    def redact(self, text: Column | str = "text") -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans share one. Nulls are preserved."""
        return coalesce(
            apply_text_udf(self._redact, "string", make_valid_utf8(text)), text
        )

    def _spans(self, texts: dict[int, str]) -> dict[int, _DetectionResult]:
        batch = _TextBatch(list(texts.values()))
        accepted = [[] for _ in texts]
        thresholds = np.array([self.thresholds[kind] for kind in KINDS])
        for start in range(0, len(batch.proposals.starts), _SCORING_BATCH_SIZE):
            candidates = batch.proposals.take(slice(start, start + _SCORING_BATCH_SIZE))
            probabilities = sigmoid(
                np.polyval(
                    self.calibration,
                    self.trees.margins(extract_span_features(batch.points, candidates)),
                )
            )
            is_accepted = probabilities >= thresholds[candidates.kinds]
            indexed_spans = batch.in_texts(candidates.take(is_accepted))
            for probability, (text_index, span) in zip(
                probabilities[is_accepted], indexed_spans, strict=True
            ):
                accepted[text_index].append((probability, span))
        return {
            row: _resolve_overlaps(text, spans)
            for (row, text), spans in zip(texts.items(), accepted, strict=True)
        }

    def _find(self, texts: pa.Array) -> pa.Array:
        results = self._spans(_select_candidate_texts(texts))
        result_type = pa.struct(
            dict.fromkeys(_DetectionResult._fields, SPANS_ARROW_TYPE)
        )
        return pa.array(
            [results.get(row, _DetectionResult([], [])) for row in range(len(texts))],
            result_type,
        )

    def _redact(self, texts: pa.Array) -> pa.Array:
        """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
        candidate_texts = _select_candidate_texts(texts)
        redacted = {
            row: _mask_spans(candidate_texts[row], spans)
            for row, (_, spans) in self._spans(candidate_texts).items()
            if spans
        }
        return pa.array(map(redacted.get, range(len(texts))), pa.string())


def _sample_labelled_candidates(
    most: int, texts: pa.Array, annotations: pa.Array
) -> pa.Array:
    """Sample up to ``most`` candidate spans per text, as rows of ``[label, kind, *features]``.

    The label is 1 if the candidate exactly matches an annotated span.
    """
    batch = _TextBatch(texts.fill_null("").to_pylist())
    indexed_spans = list(batch.in_texts(batch.proposals))
    examples = [[] for _ in texts]
    offsets = np.searchsorted(
        [text_index for text_index, _ in indexed_spans], range(len(texts) + 1)
    )
    indices_per_text = [
        np.random.default_rng(0).permutation(range(*bounds))[:most]
        for bounds in pairwise(offsets)
    ]
    sampled_indices = np.sort(np.concatenate(indices_per_text)).astype(np.int64)
    true_spans = [
        {Span(**span) for span in annotated or ()}
        for annotated in annotations.to_pylist()
    ]
    features = (
        extract_span_features(
            batch.points, batch.proposals.take(sampled_indices)
        ).tolist()
        if len(sampled_indices)
        else []
    )
    for (text_index, span), span_features in zip(
        (indexed_spans[i] for i in sampled_indices), features, strict=True
    ):
        examples[text_index].append(
            [
                float(span in true_spans[text_index]),
                float(KINDS.index(span.kind)),
                *span_features,
            ]
        )
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the median of the thresholds that minimize held-out cost.

    A false negative costs several times as much as a false positive.
    """
    thresholds = np.linspace(0.1, 0.9, 17)
    is_accepted = probabilities >= thresholds[:, None]
    cost = (is_accepted & ~labels).sum(axis=1) + _FALSE_NEGATIVE_COST * (
        ~is_accepted & labels
    ).sum(axis=1)
    return float(np.quantile(thresholds[cost == cost.min()], 0.5, method="lower"))


def train_detector(
    examples: DataFrame, max_texts: int = 5000, max_candidates: int = 200, seed: int = 0
) -> Detector:
    """Train a detector on annotated texts: ``doc_id``, ``text`` and ground-truth ``spans`` of ``kind, start, end``.

    Samples up to ``max_texts`` texts and up to ``max_candidates`` candidate spans from each, and collects
    only the candidates' features. A quarter of the texts is held out to calibrate the trees and select
    the thresholds. Raises ``ValueError`` if the examples yield no candidates to train on.
    """
    sample_candidates = partial(_sample_labelled_candidates, max_candidates)
    candidates = apply_text_udf(
        sample_candidates, "array<array<double>>", make_valid_utf8("text"), "spans"
    )
    with staged(examples.select("doc_id", "text", "spans")) as staged_examples:
        candidates_per_text = collect_bounded_sample(
            staged_examples, candidates, max_texts, seed
        )
    is_held_out = (
        candidates_per_text.value_parent_indices().to_numpy() % _CALIBRATION_FOLDS == 0
    )
    if is_held_out.all():
        raise ValueError("the examples hold too few proposals to learn from")
    dataset = (
        candidates_per_text.flatten().flatten().to_numpy().reshape(len(is_held_out), -1)
    )
    trees = fit_trees(dataset[~is_held_out, 2:], dataset[~is_held_out, 0])
    labels = dataset[is_held_out, 0] == 1
    kinds = dataset[is_held_out, 1]
    margins = trees.margins(dataset[is_held_out, 2:])
    calibration = fit_calibration(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: _select_threshold(probabilities[kinds == i], labels[kinds == i])
        for i, kind in enumerate(KINDS)
    }
    return Detector(trees, calibration, thresholds)
