"""Queries that run the corpus operators with production settings over the full tables of a corpus directory.

The directory contains the ``documents``, ``embeddings`` and ``labels`` Parquet tables. Where an
operator returns text or token ids, the query returns their digests instead.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from carefold.llm.alignment import align_tokens, count_links, score_link_support
from carefold.llm.bpe import decode_tokens, encode_documents
from carefold.llm.centroid_clustering import assign_clusters, fit_codebook
from carefold.llm.embedding_dedup import find_embedding_duplicates
from carefold.llm.language_model import language_model_scores
from carefold.llm.minhash_dedup import find_near_duplicates
from carefold.llm.mixing import allocate_copies, cyclic_weights
from carefold.llm.neighbours import find_nearest_neighbours
from carefold.llm.packing import (
    PackingConfig,
    estimate_group_count,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from carefold.llm.pii.detection import train_detector
from carefold.llm.pii.examples import generate_examples_from_corpus
from carefold.llm.pii.spans import RULE_KINDS
from carefold.llm.quality import MAX_EXAMPLES, QualityModel, train_quality_model
from carefold.llm.substring_dedup import remove_repeated_passages
from carefold.llm.toxicity import train_toxicity_model
from carefold.llm.training import sample_labelled_texts
from carefold.runtime.scratch import staged

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_SCALE = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~_in_fold(5, 0))


def quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train with documents labelled high quality as positives, holding out a fifth of the ids from both inputs."""
    positive_labels = _read_training_labels(docs.sparkSession, corpus_dir).filter(
        "quality = 1"
    )
    return train_quality_model(
        sample_labelled_texts(docs, positive_labels, "quality", MAX_EXAMPLES),
        docs.filter(~_in_fold(5, 0)),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, excluding the vector itself."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    config = PackingConfig()
    pieces = split_into_pieces(docs, config)
    checksummed = pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "lot",
    )
    return assign_pieces_to_sequences(
        checksummed, estimate_group_count(docs, config), config
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its duplicate group, and whether it is retained."""
    return find_embedding_duplicates(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at word bigram similarity >= 0.8, and whether it is retained."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), shingle_words=2
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII matches, and all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter("found.rule_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, corpus_dir, "documents")
    return docs.select(
        "doc_id",
        train_detector(generate_examples_from_corpus(docs)).find("text").alias("found"),
    ).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        sha2(format_spans("found.rule_spans"), 256).alias("base_sha256"),
        format_spans("found.spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, corpus_dir, "documents")
    return _classify(
        docs, quality_model(docs, corpus_dir).score("text"), QUALITY_THRESHOLD
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), min_words=50
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalised_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(docs, _read_training_labels(spark, corpus_dir))
    return _classify(docs, model.score("text"), TOXICITY_THRESHOLD)


def text_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    held_out = _in_fold(7, 2)
    return language_model_scores(
        read_table(spark, corpus_dir, "documents"), ~held_out, order=3
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    allocated = allocate_copies(
        docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_SCALE, MAX_COPIES
    )
    return allocated.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit 16 clusters in three iterations and return each vector's cluster, distances and centroid digest."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    codebook = fit_codebook(embeddings, clusters=16, rounds=3)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in codebook.centroids
    ]
    digest = lit(digests).cast("array<string>")[col("cluster")]
    return assign_clusters(embeddings, codebook).withColumn("centroid_sha256", digest)


def encoded_and_decoded(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    return encode_documents(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_tokens("ids"), 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by their corpus frequency."""
    aligned = align_tokens(read_table(spark, corpus_dir, "documents"))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    with staged(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ) as staged_alignments:
        return score_link_support(
            staged_alignments, count_links(staged_alignments)
        ).select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
