"""Extract classifier features from a candidate span's format and surrounding context.

A table of numbers has more candidate spans than characters, so feature extraction is vectorized
over arrays of spans, using prefix sums and pattern match positions.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from carefold.llm.arrays import sizes_to_offsets, ranges
from carefold.llm.pii.spans import (
    KINDS,
    Proposals,
    iban_remainder,
    is_one_of,
    is_digit,
    is_octet,
)

# Cue words that tend to precede each kind of PII, and those that precede non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "host", "address", "client", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "carte",
        "tarjeta",
        "karte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "telefone",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "pwd",
        "key",
        "api_key",
        "apikey",
        "bearer",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "tracking",
    "isbn",
    "serial",
    "sku",
    "version",
    "build",
    "commit",
    "sha",
    "md5",
    "checksum",
    "uuid",
    "timestamp",
    "total",
    "page",
    "pages",
    "pp",
    "vol",
    "doi",
)
# Access key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

CONTEXT_CHARS = 32
"""The number of context characters on each side of a span that its features depend on."""

_CUE_KINDS = {word: KINDS.index(kind) for kind in CUES for word in CUES[kind]}
_CUE_KINDS |= dict.fromkeys(NON_PII_CUES, len(KINDS))
_CUE = re.compile(rf"(?=[a-z])(?<![^\W_])(?:{'|'.join(_CUE_KINDS)})(?![^\W\d_])")
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"(?<!\d)(?:{_YEAR}[-./]\d\d?[-./]\d\d?|\d\d?[-./]\d\d?[-./]{_YEAR}|{_YEAR}-{_YEAR})(?!\d)"
)
_SPELT_DOT = re.compile(r"dot\b(?<!\wdot)")
_KEY_PREFIX = re.compile("|".join(KEY_PREFIXES))
# Patterns for the characters adjacent to a span: part of a word, a continuation of a number, or an assignment.
_LEFT_CONTEXT_PATTERNS = (r"\w\Z", r"\d[-./:]\Z", r"\d\)? \Z", r"[:=] ?['\"]?\Z")
_RIGHT_CONTEXT_PATTERNS = (
    r"\A\w",
    r"\A[-./:]\d",
    r"\A\)? \(?\d",
    r"\A \d{2,4}\b(?![-./])",
    r"\A\)",
)
_NEIGHBOUR_CHARS = 8


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)


def _has_only_octets(value: str) -> bool:
    return all(map(is_octet, re.findall("[0-9]+", value)))


def _character_shape(char: str) -> str:
    if char.isalnum():
        return "0" if char.isdecimal() else "a"
    return char if char.isascii() else "\n"


class _SpanContext:
    """A batch of spans, with the text reduced to those spans and their context windows."""

    def __init__(self, code_points: np.ndarray, spans: Proposals) -> None:
        window_ends = np.maximum.accumulate(spans.ends + CONTEXT_CHARS)
        window_starts = np.maximum(
            spans.starts - CONTEXT_CHARS, np.append(0, window_ends[:-1])
        )
        skipped_counts = window_ends - np.cumsum(window_ends - window_starts)
        self.points = code_points[ranges(window_starts, window_ends - window_starts)]
        self.text = self.points.tobytes().decode("utf-32-le")
        self.lowered = self.text.translate(
            {ord(char): char.lower()[0] for char in set(self.text)}
        )
        self.kinds = spans.kinds
        self.starts = spans.starts - skipped_counts
        self.ends = spans.ends - skipped_counts

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters in each span where ``mask`` is true."""
        prefix_sums = sizes_to_offsets(mask)
        return prefix_sums[self.ends] - prefix_sums[self.starts]

    def contains(self, pattern: re.Pattern) -> np.ndarray:
        """Return whether each span fully contains a match of ``pattern`` in the lowercased text."""
        sentinel = len(self.text) + 1
        starts, ends = np.array(
            [
                *(match.span() for match in pattern.finditer(self.lowered)),
                (sentinel, sentinel),
            ]
        ).T
        return ends[np.searchsorted(starts, self.starts)] <= self.ends

    def of_kind(self, kind: str, feature_fn: Callable[[str], float]) -> np.ndarray:
        """Apply ``feature_fn`` to each span of ``kind``, returning 0 for the others. Intended for the rarer kinds."""
        values = np.zeros(len(self.kinds))
        for span_index in np.flatnonzero(self.kinds == KINDS.index(kind)):
            values[span_index] = feature_fn(
                self.text[self.starts[span_index] : self.ends[span_index]]
            )
        return values

    def characters(self) -> Iterator[np.ndarray]:
        """Yield each span's length and its digit, letter and punctuation statistics."""
        lengths = self.ends - self.starts
        digit_counts = self.count(is_digit(self.points))
        letter_counts = (
            self.count((self.points >= ord(low)) & (self.points <= ord(high)))
            for low, high in ("az", "AZ")
        )
        hex_counts = digit_counts + self.count(is_one_of(self.points, "abcdefABCDEF"))
        symbol_counts = {
            char: self.count(self.points == ord(char)) for char in " .-/:()+@["
        }
        yield from (
            lengths,
            digit_counts,
            *(count / lengths for count in (digit_counts, *letter_counts, hex_counts)),
        )
        yield from (
            symbol_counts["("] == symbol_counts.pop(")"),
            sum(symbol_counts[char] > 0 for char in " ./-"),
            *symbol_counts.values(),
        )

    def digit_groups(self) -> Iterator[np.ndarray]:
        """Yield the number of digit groups, and the lengths of the first, middle, last, shortest and longest."""
        edges = np.diff(is_digit(self.points), prepend=False, append=False)
        group_starts, group_ends = (
            np.append(np.flatnonzero(edges), [0, 0]).reshape(-1, 2).T
        )
        edge_prefix_sums = sizes_to_offsets(edges)
        first_group = edge_prefix_sums[self.starts + 1] // 2
        counts = (edge_prefix_sums[self.ends] + 1) // 2 - first_group
        padded_counts = np.maximum(counts, 1)
        group_indices = ranges(first_group, padded_counts)
        offsets = sizes_to_offsets(padded_counts)[:-1]
        ends = np.minimum(
            group_ends[group_indices], np.repeat(self.ends, padded_counts)
        )
        sizes = np.maximum(
            ends
            - np.maximum(
                group_starts[group_indices], np.repeat(self.starts, padded_counts)
            ),
            0,
        )
        yield from (
            counts,
            sizes[offsets],
            sizes[offsets + padded_counts // 2],
            sizes[offsets + padded_counts - 1],
        )
        yield from (
            np.minimum.reduceat(sizes, offsets),
            np.maximum.reduceat(sizes, offsets),
        )

    def digit_values(self) -> Iterator[np.ndarray]:
        """Yield each span's first digit, and whether it is a card number that passes the Luhn check."""
        digit_mask = is_digit(self.points)
        values = self.points[digit_mask].astype(np.int64) - ord("0")
        digit_offsets = sizes_to_offsets(digit_mask)
        start = digit_offsets[self.starts]
        end = digit_offsets[self.ends]
        doubled = 2 * values - 9 * (values > 4)
        parity = np.arange(len(values)) % 2
        prefix_sums = np.array(
            [
                sizes_to_offsets(np.where(parity == doubled_parity, doubled, values))
                for doubled_parity in (0, 1)
            ]
        )
        yield np.where(end > start, np.append(values, 0)[start], -1)
        yield (self.kinds == KINDS.index("card")) & (
            (prefix_sums[end % 2, end] - prefix_sums[end % 2, start]) % 10 == 0
        )

    def cue_distances(self) -> Iterator[np.ndarray]:
        """Yield each span's distance from the nearest preceding cue of its kind, then from the nearest non-PII cue.

        Distances are measured from the end of the cue, and are ``CONTEXT_CHARS`` if the left context has none.
        """
        bounds = np.full(
            (2, len(KINDS) + 1, len(self.text) + 1), -CONTEXT_CHARS, dtype=np.int32
        )
        for cue in _CUE.finditer(self.lowered):
            bounds[:, _CUE_KINDS[cue[0]], cue.end() : cue.end() + CONTEXT_CHARS] = [
                [cue.start()],
                [cue.end()],
            ]
        for kinds in (self.kinds, len(KINDS)):
            start, end = bounds[:, kinds, self.starts]
            yield np.where(
                start > self.starts - CONTEXT_CHARS, self.starts - end, CONTEXT_CHARS
            )

    def neighbours(self) -> Iterator[np.ndarray]:
        """Yield whether each left and right context pattern matches. Each distinct context shape is tested once."""
        shapes = np.frombuffer(
            self.text.translate(
                {ord(char): _character_shape(char) for char in set(self.text)}
            ).encode(),
            "u1",
        )
        windows = np.lib.stride_tricks.sliding_window_view(shapes, _NEIGHBOUR_CHARS)

        def match_windows(
            patterns: Sequence[str], window_starts: np.ndarray
        ) -> Iterator[np.ndarray]:
            encoded = pa.array(
                windows[window_starts].view("<u8").ravel()
            ).dictionary_encode()
            unique_shapes = [
                packed.to_bytes(_NEIGHBOUR_CHARS, "little").decode()
                for packed in encoded.dictionary.to_pylist()
            ]
            for search in (re.compile(pattern).search for pattern in patterns):
                yield np.array([search(shape) is not None for shape in unique_shapes])[
                    encoded.indices.to_numpy()
                ]

        yield from match_windows(_LEFT_CONTEXT_PATTERNS, self.starts - _NEIGHBOUR_CHARS)
        yield from match_windows(_RIGHT_CONTEXT_PATTERNS, self.ends)


def extract_span_features(code_points: np.ndarray, spans: Proposals) -> np.ndarray:
    """Return a feature matrix with one row per span.

    Requires at least one span, and ``CONTEXT_CHARS`` of padding at each end of ``code_points``.
    """
    context = _SpanContext(code_points, spans)
    columns = [
        *(spans.kinds == kind for kind in range(len(KINDS))),
        *context.characters(),
        *context.digit_groups(),
        *context.digit_values(),
        context.of_kind("iban", iban_remainder) == 1,
        context.of_kind("ip", _has_only_octets),
        context.of_kind("secret", _entropy),
        context.contains(_DATE),
        context.contains(_SPELT_DOT),
        np.isin(
            context.starts,
            [match.start() for match in _KEY_PREFIX.finditer(context.text)],
        ),
        *context.cue_distances(),
        *context.neighbours(),
    ]
    return np.stack(columns, dtype=np.float32).T
