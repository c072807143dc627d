"""Find high-precision PII spans with fixed rules, and high-recall, overlapping candidates for the classifier.

No span crosses a line break, and every pattern runs in linear time.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "ssn", "iban", "secret")

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

PREFILTER_PATTERN = rf"(?i)[0-9@:=]|{_AT}[^ ()\[\]]+{_DOT}[^ \n]"
"""Matches every line with a rule span or a candidate, including in Arrow, where word characters are ASCII-only."""


class Span(NamedTuple):
    """A text span with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


class Proposals(NamedTuple):
    """Candidate spans as parallel arrays sorted by ``starts``, with ``kinds`` as indices into ``KINDS``."""

    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indexer: slice | np.ndarray) -> "Proposals":
        """Select spans by slice, index array or boolean mask."""
        return Proposals(*(field[indexer] for field in self))


def is_digit(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are ASCII digits."""
    return (code_points >= ord("0")) & (code_points <= ord("9"))


def is_one_of(code_points: np.ndarray, chars: str) -> np.ndarray:
    """Return a mask of the code points that occur in ``chars``, a small set of characters."""
    return np.logical_or.reduce([code_points == ord(char) for char in chars])


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length has a value of at most 255."""
    return int(digits.lstrip("0")[:4] or 0) <= 255


# The lookbehinds skip start positions inside a run that has already failed to match. They do not change the matches.
_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        lambda _: True,
    ),
    "ip": (
        re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        lambda value: all(map(is_octet, value.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.%+-])(?=([\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}))",
        ),
        ("ip", r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}))"),
        ("ip", r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?!\w)"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "secret",
            r"(?<![A-Za-z0-9_+/-])((?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}={0,2})",
        ),
        ("secret", r"""[:=] ?["']?([^\s"',;]{6,})"""),
    )
]
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
_MAX_DIGIT_GROUPS = 6


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that matches ``PREFILTER_PATTERN``."""
    offset = 0
    matches_prefilter = re.compile(PREFILTER_PATTERN).search
    for line in text.split("\n"):
        if matches_prefilter(line):
            yield offset, line
        offset += len(line) + 1


def rule_spans(line: str, offset: int = 0) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass validation. An invalid match is not retried."""
    for kind, (pattern, is_valid) in _RULES.items():
        for match in pattern.finditer(line):
            if is_valid(match[0]):
                yield Span(kind, offset + match.start(), offset + match.end())


def find_pattern_spans(line: str, offset: int = 0) -> Iterator[Span]:
    """Yield candidate spans that look like an email address, IP address, IBAN or secret."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(line):
            yield Span(kind, offset + match.start(1), offset + match.end(1))


def _find_digit_runs(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the kinds, starts and ends of all runs of adjacent digit groups with a plausible digit count.

    A group may start with ``+`` or ``(``. Adjacent groups may have a ``)`` and then a separator between them.
    """
    digit_starts, ends = (
        np.flatnonzero(np.diff(is_digit(code_points), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    starts = digit_starts - is_one_of(
        code_points[np.maximum(digit_starts - 1, 0)], "+("
    )
    digit_offsets = np.append(0, np.cumsum(ends - digit_starts))
    separator_positions = ends[:-1] + (code_points[ends[:-1]] == ord(")"))
    run_ids = np.append(
        0,
        np.cumsum(
            separator_positions + is_one_of(code_points[separator_positions], " ./-")
            != starts[1:]
        ),
    )
    for extra_groups in range(min(_MAX_DIGIT_GROUPS, len(starts))):
        first_groups = np.flatnonzero(
            run_ids[extra_groups:] == run_ids[: len(run_ids) - extra_groups]
        )
        digit_counts = (
            digit_offsets[first_groups + extra_groups + 1] - digit_offsets[first_groups]
        )
        for kind, valid_counts in _DIGIT_COUNTS.items():
            matches = first_groups[
                (digit_counts >= valid_counts.start)
                & (digit_counts < valid_counts.stop)
            ]
            yield np.array(
                [
                    np.full(len(matches), KINDS.index(kind)),
                    starts[matches],
                    ends[matches + extra_groups],
                ],
                np.int32,
            )


def find_candidate_spans(text: str, code_points: np.ndarray) -> Proposals:
    """Return all candidate PII spans in ``text``, sorted by start. ``code_points`` must encode the same text."""
    matches = (
        span
        for offset, line in find_candidate_lines(text)
        for span in find_pattern_spans(line, offset)
    )
    pattern_spans = np.fromiter(
        ((KINDS.index(kind), *bounds) for kind, *bounds in matches),
        np.dtype((np.int32, 3)),
    )
    spans = Proposals(*np.hstack([pattern_spans.T, *_find_digit_runs(code_points)]))
    return spans.take(np.argsort(spans.starts, kind="stable"))
