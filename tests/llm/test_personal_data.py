"""Tests for PII rules, candidate spans and boosted trees. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from carefold.llm.pii.boosting import fit_calibration, fit_trees
from carefold.llm.pii.detection import train_detector
from carefold.llm.pii.examples import generate_synthetic_examples, made_up_sentence
from carefold.llm.pii.features import CONTEXT_CHARS, extract_span_features
from carefold.llm.pii.spans import (
    PREFILTER_PATTERN,
    KINDS,
    find_candidate_lines,
    passes_luhn,
    find_pattern_spans,
    find_candidate_spans,
    rule_spans,
)
from carefold.llm.queries import personal_data, read_table
from carefold.llm.training import sigmoid
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support import rows_of


def apply_reference_rules(text):
    """Return (kind, start, end) spans using a naive reference implementation of the PII rules."""

    def is_card(digits):
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: is_card(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def evaluate_column(spark, column, texts):
    return [
        value
        for _, value in rows_of(
            make_documents(spark, enumerate(texts)).select(
                "doc_id", column.alias("found")
            )
        )
    ]


def test_rule_spans_match_reference_implementation():
    rng = random.Random(0)
    fragments = [
        *"a_@..  -+()019é",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.3",
        "4111111111111111",
        "+1 555",
        "0100 ",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        assert list(rule_spans(text)) == apply_reference_rules(text), text


def reference_digit_runs(text):
    groups = list(re.finditer(r"[+(]?([0-9]+)", text))
    for start in range(len(groups)):
        for run in (
            groups[start:end]
            for end in range(start + 1, min(start + 6, len(groups)) + 1)
        ):
            num_digits = sum(len(group[1]) for group in run)
            if all(
                re.fullmatch(r"\)?[ ./-]?", text[left.end() : right.start()])
                for left, right in pairwise(run)
            ):
                valid_length = {
                    "phone": 7 <= num_digits <= 15,
                    "card": 13 <= num_digits <= 19,
                    "ssn": num_digits == 9,
                }
                yield from (
                    (kind, run[0].start(), run[-1].end())
                    for kind in valid_length
                    if valid_length[kind]
                )


def test_vectorised_candidates_and_features_match_per_span_results():
    fragments = [
        *"  ..--/+()\né",
        "1",
        "07",
        "555",
        "4111",
        "2021-03-04",
        "card ",
        "Tel: ",
        "page ",
        "a@b.c",
        "key=sk-x",
    ]
    text = (
        "\n" * CONTEXT_CHARS
        + "".join(random.Random(1).choices(fragments, k=6000))
        + "\n" * CONTEXT_CHARS
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    candidates = find_candidate_spans(text, code_points)
    spans = [
        (KINDS[kind], start, end) for kind, start, end in zip(*candidates, strict=True)
    ]
    assert sorted(spans) == sorted(
        [*find_pattern_spans(text), *reference_digit_runs(text)]
    )

    batch_features = extract_span_features(code_points, candidates)
    group_feature_offset = 24
    for i, (kind, start, end) in enumerate(spans):
        assert extract_span_features(code_points, candidates.take([i])).tolist() == [
            batch_features[i].tolist()
        ]
        groups = re.findall("[0-9]+", text[start:end])
        digits = "".join(groups)
        sizes = [len(group) for group in groups] or [0]
        expected = [
            len(groups),
            sizes[0],
            sizes[len(sizes) // 2],
            sizes[-1],
            min(sizes),
            max(sizes),
        ]
        expected += [int(digits[:1] or -1), kind == "card" and passes_luhn(digits)]
        assert (
            batch_features[i, group_feature_offset:][: len(expected)].tolist()
            == expected
        )


def test_generalises_to_unseen_formats(spark, detector):
    positives = [
        "ring 0161 496 0123 today",
        "mobile: 07700-900123",
        "fax +49 (0)30/1234567",
        "card no. 3056 930902 5904",
        "mail first.last+tag(at)uni-x.ac.uk",
        "password: Tr0ub4dor&3",
        "from fe80::1ff:fe23:4567:890a on",
        "account FR14 2004 1010 0505 0001 3M02 606",
        "ssn 078 05 1120",
        "bearer eyJhbGciOiJIUzI1NiJ9eyJzdWIiOiIx",
    ]
    negatives = [
        "won 6-4 3-6 7-6 6-2 in Paris",
        "at 48.858370 2.294481 exactly",
        "arXiv:2107.06499v2 shows",
        "CVE-2021-44228",
        "some 1 234 567,89 euros",
        "from 08.30-17.00 daily",
        "size 1920x1080 or 3840x2160",
        "ISSN 0317-8471",
        "Note: everything else stays",
        "ratio = 3.14159265",
        "in 2018/2019 and 2020/21",
        "RFC 7230-7235 define it",
        "on 20210304 at 103000",
        "Nature 521, 436-444 (2015)",
        "the secret: patience",
        "color: #a1b2c3;",
    ]
    predictions = [
        bool(row.spans)
        for row in evaluate_column(spark, detector.find(), positives + negatives)
    ]
    false_negatives = [
        text
        for text, flagged in zip(positives, predictions, strict=False)
        if not flagged
    ]
    false_positives = [
        text
        for text, flagged in zip(negatives, predictions[len(positives) :], strict=True)
        if flagged
    ]
    assert (
        len(false_negatives) <= len(positives) / 3
        and len(false_positives) <= len(negatives) / 4
    ), (false_negatives, false_positives)


def test_prefilter_keeps_all_candidate_spans():
    ats = ["@", " at ", " AT ", "[at]", " (At) "]
    dots = [".", " dot ", "[dot]", " [DOT] ", "(dot) ", " (dot]"]
    addresses = list(
        map(
            "".join,
            product(
                ["jane", "é"], ats, ["example", "bü-ro", "汉"], dots, ["com", "рф"]
            ),
        )
    )
    for address in addresses:
        spans = [
            span
            for offset, line in find_candidate_lines(f"so\n{address}")
            for span in find_pattern_spans(line, offset)
        ]
        assert spans == list(find_pattern_spans(address, 3)) != [], address
    assert all(
        pc.match_substring_regex(pa.array(addresses), PREFILTER_PATTERN).to_pylist()
    )
    assert not list(find_candidate_lines("We met at noon. Then we ate at the inn."))


def test_redacts_obfuscated_email_on_line_without_digits(spark, detector):
    assert evaluate_column(
        spark, detector.redact(), ["write to jane at example [dot] com now"]
    ) == ["write to [EMAIL] now"]


def test_sample_data_includes_all_rule_spans_with_few_extra_detections(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for row in (
        personal_data(spark, folder)
        .join(read_table(spark, folder, "documents"), "doc_id")
        .collect()
    ):
        expected = [
            ":".join(map(str, span)) for span in apply_reference_rules(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            ",".join(expected).count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert set(expected) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            expected or re.search(r'[0-9]{16}|(?i:token) = "', row.text)
        ), row.text


def test_redacts_pii_missed_by_rules_and_preserves_hard_negatives(spark, detector):
    cases = {
        "😀 é\nsee ann@example.org, 10.0.0.1.": "😀 é\nsee [EMAIL], [IP].",
        "ask josé.ñ@example.org or bo [at] example [dot] org now": "ask [EMAIL] or [EMAIL] now",
        "ring (202) 555-0143 today": "ring [PHONE] today",
        "so +1 (202) 555-0143 192.168.223.204 it is": "so [PHONE] [IP] it is",
        "paid with 4111 1111 1111 1112 then": "paid with [CARD] then",
        "her SSN is 078-05-1120.": "her SSN is [SSN].",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" is set': 'token = "[SECRET]" is set',
        'token = "0a1b2c4111111111111111d3e4f5a6b7c8d9e0fa"': 'token = "[SECRET]"',
        "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
    }
    negatives = [
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 fixed it",
        "order 4111111111111112 has shipped",
        "on 2021-03-04 at 10:30, in 1914-1918",
        "Apache License, Version 2.0.",
        "ISBN 978-3-161-48410-0",
        None,
        "",
        "See pages 123-145 (2019).",
        "The key: understanding how it works",
    ]
    assert evaluate_column(spark, detector.redact(), [*cases, *negatives]) == [
        *cases.values(),
        *negatives,
    ]


def test_high_precision_and_recall_on_held_out_sentences(spark, detector):
    texts, ground_truth = zip(
        *map(made_up_sentence, range(10**6, 10**6 + 1000)), strict=True
    )
    predictions = [
        set(map(tuple, row.spans))
        for row in evaluate_column(spark, detector.find(), texts)
    ]
    true_positives = sum(
        len(predicted & set(spans))
        for predicted, spans in zip(predictions, ground_truth, strict=True)
    )
    assert true_positives > 0.95 * sum(
        map(len, ground_truth)
    ) and true_positives > 0.9 * sum(map(len, predictions))


def test_edge_case_and_adversarial_texts_are_fully_scanned(spark, detector):
    long_texts = [
        unit * 100_000 + " a@b.co" for unit in ("x", "7", "a.", "1 ", "+", "word ")
    ]
    results = evaluate_column(spark, detector.find(), [*EDGE_CASE_TEXTS, *long_texts])
    assert [row.spans for row in results[: len(EDGE_CASE_TEXTS)]] == [[]] * len(
        EDGE_CASE_TEXTS
    )
    expected_spans = [[("email", len(text) - 6, len(text))] for text in long_texts]
    assert [row.rule_spans for row in results[len(EDGE_CASE_TEXTS) :]] == expected_spans
    assert evaluate_column(spark, detector.find(), []) == []


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        train_detector(generate_synthetic_examples(spark, 0))


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)
    assert (
        (fit_trees(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).mean() > 0.95


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(1)
    margins = rng.normal(scale=4, size=50_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, labels) == pytest.approx([0.5, -1], abs=0.04)
