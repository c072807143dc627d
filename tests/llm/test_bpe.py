"""Test BPE encoding and decoding against the tokenizers library. All texts and the small vocabularies are synthetic."""

import random
import string
from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from carefold.llm import merge_rules, queries
from carefold.llm.arrays import from_binary
from carefold.llm.bpe import (
    DEFAULT_TOKENIZER,
    SpeculativeEncoder,
    decode_tokens,
    encode_documents,
)
from carefold.llm.byte_level import read_vocabulary_file
from carefold.llm.merge_rules import NO_TOKEN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    needs_tokenizers,
    random_prose,
    tokenizer_edge_case_texts,
    make_raw_documents,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary_file(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return SpeculativeEncoder()


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def small_tokenizer(path, merges):
    vocabulary = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, reversed(merges))]
    )
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(path))
    return tokenizer


@pytest.mark.parametrize(
    "sizes", [{}, {"_STRETCH_BYTES": 3, "_IN_STEP_BYTES": 20, "_HEAP_BYTES": 11}]
)
@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_library_for_random_ordered_merges(
    tmp_path, monkeypatch, seed, sizes
):
    """Random merges over a two-letter alphabet overlap frequently and create unreachable tokens."""
    for name, size in sizes.items():
        monkeypatch.setattr(merge_rules, name, size)
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4 * seed:
        pair = rng.choice(tokens[:9]), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = small_tokenizer(tmp_path / "small.json", merges)
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.choice([2, 3, 5, 40]))) for _ in range(400)
    ]
    encoder = SpeculativeEncoder(str(tmp_path / "small.json"))
    assert encoder.encode(pa.array(texts)[1:]).to_pylist() == reference_token_ids(
        tokenizer, texts[1:]
    )


def test_rejects_out_of_order_merges(tmp_path):
    small_tokenizer(tmp_path / "small.json", [("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="before any merge uses it"):
        SpeculativeEncoder(str(tmp_path / "small.json"))


@needs_tokenizers
def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SpeculativeEncoder("word_bpe_49k.json")


@needs_tokenizers
def test_encoding_matches_library_for_edge_case_and_long_texts(encoder, library):
    rng = random.Random(0)
    long_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in (string.ascii_letters, "01", "-=", "汉字的")
    ]
    texts = [
        *tokenizer_edge_case_texts(rng, 20_000),
        *EDGE_CASE_TEXTS,
        *long_words,
        " " * 5000,
        random_prose(rng, 20_000),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@needs_tokenizers
@pytest.mark.parametrize(
    "parts",
    [
        "ACGT",
        "汉字的一是不",
        ["a"],
        ["abc"],
        ["-"],
        ["=" * 37, "-" * 90],
        ["0", "0" * 50],
    ],
)
def test_encodes_very_long_word_exactly_with_bounded_heap(
    encoder, library, monkeypatch, parts
):
    word = " " + "".join(random.Random(3).choices(parts, k=100_000 // len(parts[-1])))
    heap_merge_spy = Mock(wraps=encoder.rules._merge_by_queue)
    monkeypatch.setattr(encoder.rules, "_merge_by_queue", heap_merge_spy)
    assert encoder.encode(pa.array([word])).to_pylist() == reference_token_ids(
        library, [word]
    )
    assert all(len(call.args[0]) < 20_000 for call in heap_merge_spy.call_args_list)


@needs_tokenizers
def test_proposals_fail_verification_iff_incorrect(encoder, library):
    words = sorted(
        {f" {word.strip('.')}" for word in random_prose(random.Random(1), 3000).split()}
    )
    data, offsets = from_binary(pa.array(words), np.uint8)
    tokens = encoder.rules.propose(data, offsets)
    proposals = [
        word_tokens[word_tokens != NO_TOKEN].tolist()
        for word_tokens in np.split(tokens, offsets[1:-1])
    ]
    mismatched_indices = [
        i
        for i, ids in enumerate(reference_token_ids(library, words))
        if ids != proposals[i]
    ]
    assert 0 < len(mismatched_indices) < len(words)
    assert encoder.rules.failing_words(tokens, offsets).tolist() == mismatched_indices


@needs_tokenizers
def test_edge_case_rows_round_trip(spark, library):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "twice <|endoftext|> over")] * 2,
    ]
    result_df = encode_documents(make_documents(spark, rows)).withColumn(
        "text", decode_tokens("ids")
    )
    assert rows_of(result_df) == [
        (doc_id, *reference_token_ids(library, [text]), text or "")
        for doc_id, text in rows
    ]
    assert (
        encode_documents(make_documents(spark, []))
        .select(decode_tokens("ids"))
        .collect()
        == []
    )
    assert encode_documents(make_documents(spark, [(1, None)])).select(
        "ids", decode_tokens("ids")
    ).collect() == [([], "")]
    latin1_df = encode_documents(
        make_raw_documents(spark, [(1, "une étude".encode("latin-1"))])
    )
    assert latin1_df.select(decode_tokens("ids")).first()[0] == "une �tude"


@needs_tokenizers
def test_decoding_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(9))]
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        pa.table({"row": range(502), "ids": [*id_lists, None, [None, -1, 64]]})
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert rows_of(df.select("row", decode_tokens("ids").alias("text"))) == list(
        enumerate([*expected, "", "a"])
    )


@needs_tokenizers
def test_query_hashes_match_library_ids_and_original_texts(spark, data_dir, library):
    corpus_dir = f"{data_dir}/sf0.01"
    texts = dict(
        rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, ids)), texts[doc_id])
            ),
        )
        for doc_id, ids in zip(
            texts, reference_token_ids(library, texts.values()), strict=True
        )
    ]
    assert rows_of(queries.encoded_and_decoded(spark, corpus_dir)) == expected
