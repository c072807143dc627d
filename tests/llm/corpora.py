"""Test corpus builders and helpers. All texts and vectors are synthetic."""

import os
import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İstanbul ΟΔΟΣ 汉字 😀 a\x00b",
    "x" * 300_000,
]

# Column names that the operators use for their outputs and intermediate results.
CLASHING_COLUMNS = [
    "size",
    "key",
    "lot",
    "row",
    "copies",
    "score",
    "kept",
    "count",
    "cell",
    "node",
    "role",
    "label",
    "start",
    "version",
    "component_id",
    "rank",
    "weight",
]

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to the vocabularies"
)


def make_df(spark, rows, **column_types):
    """Build a DataFrame with the given column types, plus a dummy column for each name in CLASHING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=False)) for row in rows],
        pa.schema(column_types),
    )
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["noise"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def make_raw_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, bytes) tuples. The bytes need not be valid UTF-8."""
    return make_df(
        spark, rows, doc_id=pa.int64(), text=pa.binary(), source=pa.string()
    ).withColumn("text", col("text").cast("string"))


def tokenizer_edge_case_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short texts from tokenizer edge cases: whitespace, contractions, punctuation and rare characters."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "'",
        "'s",
        "'re",
        "'ll",
        "'S",
        "l",
        "e",
        "a",
        "the",
        "aaa",
        "ing",
        "é",
        "e\u0301",
        "ß",
        "7",
        "000",
        "½",
        "!",
        "...",
        "--",
        "汉",
        "😀",
        "𝒳",
        "\u088f",
        "\x00",
        "\ufffd",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "<s>",
        "<0x41>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def make_embeddings(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowered_words(text):
    return words_of((text or "").encode().lower().decode())


def unique_words(prefix, count):
    """Generate unique words by appending a sequence number to the prefix."""
    return [f"{prefix}{i}" for i in range(count)]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = [
        "an",
        "er",
        "in",
        "on",
        "re",
        "th",
        "es",
        "ly",
        "ou",
        "st",
        "ha",
        "ble",
    ]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = [
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


def run_sql(corpus_dir, statement, **tables):
    """Run a DuckDB statement against the corpus documents and any extra Arrow tables, returning rows as dicts."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        for name, table in tables.items():
            conn.register(name, table)
        result = conn.execute(statement)
        return [
            dict(zip((column[0] for column in result.description), row, strict=True))
            for row in result.fetchall()
        ]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
