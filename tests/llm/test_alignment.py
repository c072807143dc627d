"""Test alignment against a reference that encodes whole texts and sums token byte lengths. All texts are synthetic."""

import json
import random
import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carefold.llm import alignment, queries
from carefold.llm.alignment import (
    TOKEN_COLUMNS,
    TokenAligner,
    align_tokens,
    count_links,
    score_link_support,
    token_spans,
)
from carefold.llm.byte_level import token_bytes, read_vocabulary_file
from carefold.runtime.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    needs_tokenizers,
    random_prose,
    tokenizer_edge_case_texts,
    make_raw_documents,
)
from tests.support import assert_same_rows, rows_of

pytestmark = needs_tokenizers


class ReferenceAligner:
    def __init__(self):
        self.files = read_vocabulary_file(
            "byte_bpe_50k.json"
        ).decode(), read_vocabulary_file("piece_bpe_32k.model")
        self.a, self.b = Tokenizer.from_str(self.files[0]), SentencePieceProcessor(
            model_proto=self.files[1]
        )
        self.a.encode_special_tokens = True
        self.a_bytes = token_bytes(json.loads(self.files[0]))

    def b_bytes(self, token):
        piece = self.b.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:5])
            if self.b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    def align(self, text):
        """Return the alignment columns for the text and the token ID pair of each link."""
        prefixed_text = f" {text or ''}"
        ids = self.a.encode(prefixed_text, add_special_tokens=False).ids, self.b.encode(
            text or ""
        )
        decoded = [self.a_bytes[token] for token in ids[0]], [
            self.b_bytes(token) for token in ids[1]
        ]
        if any(b"".join(side) != prefixed_text.encode() for side in decoded):
            ids = decoded = [], []
        widths = [list(map(len, side)) for side in decoded]
        byte_to_token = [
            [token for token, width in enumerate(side) for _ in range(width)]
            for side in widths
        ]
        links = [
            (ids[0][a], ids[1][b]) for a, b in set(zip(*byte_to_token, strict=True))
        ]
        boundaries = [
            0,
            *sorted(set(accumulate(widths[0])) & set(accumulate(widths[1]))),
        ]
        groups = [
            "|".join(
                ",".join(
                    str(ids[side][i])
                    for i in sorted(set(byte_to_token[side][start:end]))
                )
                for side in (0, 1)
            )
            for start, end in pairwise(boundaries)
        ]
        packed_tokens = {
            name: b"".join(
                struct.pack("<I", token * 1024 + width)
                for token, width in zip(*side, strict=True)
            )
            for name, *side in zip(TOKEN_COLUMNS, ids, widths, strict=True)
        }
        counts = {
            "n_a": len(ids[0]),
            "n_b": len(ids[1]),
            "n_groups": len(groups),
            "n_links": len(links),
        }
        return {**packed_tokens, **counts, "groups": ";".join(groups)}, links

    def supported(self, rows):
        aligned = [(doc_id, *self.align(text)) for doc_id, text in rows]
        pair_counts = Counter(pair for *_, links in aligned for pair in links)
        max_counts = defaultdict(int)
        for (_, b), count in pair_counts.items():
            max_counts[b] = max(max_counts[b], count)
        return [
            {
                "doc_id": doc_id,
                **{
                    name: value
                    for name, value in columns.items()
                    if name not in TOKEN_COLUMNS
                },
                "n_best": sum(pair_counts[a, b] == max_counts[b] for a, b in links),
                "count_sum": sum(pair_counts[pair] for pair in links),
            }
            for doc_id, columns, links in aligned
        ]


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.mark.parametrize("works_by_word", [True, False])
def test_spans_match_reference_across_word_cache_evictions(
    plain, monkeypatch, works_by_word
):
    monkeypatch.setattr(alignment, "_REMEMBERED_BYTES", 300_000)
    aligner = TokenAligner(*plain.files)
    rng = random.Random(0)
    assert aligner.works_by_word
    aligner.works_by_word = works_by_word
    lossy_batch = ["▁", "sound words, then ▁ one that is not", "sound words"]
    for texts in (
        *(tokenizer_edge_case_texts(rng, 1500) for _ in range(4)),
        lossy_batch,
        [None],
        [" ", "a ", "a  ", " a"],
    ):
        sliced_texts = pa.array(["an earlier chunk of the batch", *texts])[1:]
        assert aligner.align(sliced_texts).to_pylist() == [
            plain.align(text)[0] for text in texts
        ]


def test_windowed_tokenization_is_exact_for_texts_without_spaces(plain, monkeypatch):
    monkeypatch.setattr("carefold.llm.token_spans._WINDOW_BYTES", 900)
    monkeypatch.setattr("carefold.llm.token_spans._OVERLAP_BYTES", 300)
    aligner = TokenAligner(*plain.files)
    rng = random.Random(4)
    for side in aligner.sides:
        side.coarse = Mock(wraps=side.coarse)
    alphabets = [
        "ACGT",
        "汉字的一是不。😀𝒳",
        "a",
        ["abc"],
        "-",
        "\n",
        " ",
        "0",
        ["'s", "'", "ll", "\n\n", "é", "1", "\0"],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=5000)) + suffix
        for alphabet in alphabets
        for suffix in ("", " and more")
    ]
    assert aligner.align(pa.array(texts)).to_pylist() == [
        plain.align(text)[0] for text in texts
    ]
    tokenizer_inputs = [
        text
        for side in aligner.sides
        for call in side.coarse.call_args_list
        for text in call.args[0].to_pylist()
    ]
    assert max(map(len, tokenizer_inputs)) < 1000

    lossy_texts = ["▁" + texts[0], texts[0] + "▁" + texts[2]]
    assert aligner.align(pa.array(lossy_texts))["n_a"].to_pylist() == [0, 0]


def test_refines_token_boundaries_inside_multibyte_character(spark, plain):
    aligner = TokenAligner(*plain.files)
    text = pa.array([" 𝒳".encode()])
    for side in aligner.sides:
        coarse = side.coarse(text)
        assert set(coarse.ends) <= {1, 5} and not coarse.is_exact.all()
    aligned_df = align_tokens(
        make_documents(spark, [(1, "𝒳"), (2, None), (3, "the")]).coalesce(1)
    )
    byte_spans = [
        (token, start, start + 1) for start, token in enumerate(plain.b.encode("𝒳"))
    ]
    spans = rows_of(aligned_df.select("doc_id", token_spans("b_tokens").alias("spans")))
    assert spans == [(1, byte_spans), (2, []), (3, [(*plain.b.encode("the"), 0, 4)])]


@pytest.mark.parametrize("common_pairs", [0, 20, alignment.MAX_COMMON_PAIRS])
def test_link_support_is_independent_of_common_pair_limit(spark, plain, common_pairs):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        *tokenizer_edge_case_texts(rng, 50),
        *(random_prose(rng, 80) for _ in range(10)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "another"), (None, "no id")]
    aligned_df = materialize(align_tokens(make_documents(spark, rows)))
    support_df = score_link_support(aligned_df, count_links(aligned_df), common_pairs)
    assert_same_rows(support_df.toArrow().to_pylist(), plain.supported(rows))


def test_replaces_invalid_utf8_bytes(spark, plain):
    aligned_df = align_tokens(
        make_raw_documents(spark, [(1, "une étude".encode("latin-1"))])
    )
    assert aligned_df.drop("doc_id").toArrow().to_pylist() == [
        plain.align("une �tude")[0]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_returns_zero_counts(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(queries.token_alignments(spark, str(tmp_path))) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in rows
    ]


def test_query_matches_reference(spark, data_dir, plain):
    corpus_dir = f"{data_dir}/sf0.001"
    expected = plain.supported(
        rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and sha256(groups.encode()).hexdigest()
    assert_same_rows(
        queries.token_alignments(spark, corpus_dir).toArrow().to_pylist(), expected
    )
