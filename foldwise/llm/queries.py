"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding). Each query takes ``(spark, data_dir)`` and reads full tables.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.chat import (
    ChatTemplate,
    content_part,
    format_turns,
    assemble_conversations,
    parse_turns,
)
from foldwise.llm.decontamination import compute_benchmark_overlap
from foldwise.llm.language import LanguageModel, fit_language_model
from foldwise.llm.mixing import Mixture, assign_cyclic_weights
from foldwise.llm.neighbours import VectorIndex
from foldwise.llm.ppm import PpmModel
from foldwise.llm.rows import row_key, encode_utf8, word_count
from foldwise.llm.sharding import shuffle_into_shards
from foldwise.llm.simhash import cluster_near_duplicates
from foldwise.llm.token_counts import length_histogram
from foldwise.llm.token_files import read_token_files, write_token_files
from foldwise.llm.unigram import UnigramModel
from foldwise.runtime import materialize, unique_shared_path

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
END_ID = 2
N_NEIGHBOURS = 20
QUERY_STRIDE = 20
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2

logger = logging.getLogger(__name__)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of encoded document lengths and what each context limit would retain."""
    return length_histogram(read(spark, data_dir, "documents"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format text turns (conv_id, turn, role, text), parse them back and checksum the result."""
    messages = turns.withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )
    parsed = parse_turns(F.col("formatted"), F.col("loss_mask"), ChatTemplate())
    transcript = (
        "transform(turns, turn -> concat(turn.role, chr(10), turn.content, chr(10)))"
    )
    return (
        assemble_conversations(format_turns(messages))
        .withColumn("turns", parsed)
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2(array_join({transcript}, ''), 256) AS turns_sha256",
            "bigint(length(array_join(turns.trained, ''))) AS loss_chars",
            "sha2(array_join(turns.trained, ''), 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "size(attachments) AS n_attachments",
            "attachment_tokens",
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    documents = read(spark, data_dir, "documents")
    texts = documents.select("doc_id", _is_held_out(4).alias("held_out"), "text")
    return train_language_classifier(documents).identify(texts).drop("text")


def train_language_classifier(documents: DataFrame) -> LanguageModel:
    """Train a language classifier on the labelled documents, excluding the held-out quarter."""
    return fit_language_model(documents.filter(~_is_held_out(4)))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards of equal row counts."""
    metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(encode_utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = shuffle_into_shards(metadata, N_SHARDS, keys=["doc_id", "text_crc32"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's location in them."""
    return token_file_round_trip(read(spark, data_dir, "documents"))


def token_file_round_trip(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to a new shared directory, and list the documents in them."""
    output_dir = output_dir or unique_shared_path(documents.sparkSession, "tokens")
    write_token_files(documents, output_dir, END_ID)
    logger.info("Token files written to %s", output_dir)
    return read_token_files(documents.sparkSession, output_dir, with_ids=False)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every twentieth vector's nearest neighbours by inner product, excluding self-matches."""
    embeddings = read(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(embeddings).search(
        query_vectors, N_NEIGHBOURS, skip_own_id=True
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and under a unigram baseline.

    One seventh of the documents is held out of training for both models.
    """
    documents = read(spark, data_dir, "documents")
    training = documents.filter(~_is_held_out(7))
    keyed = documents.select(row_key("doc_id", "text").alias("key"), "text")
    baseline = UnigramModel.fit(training)
    base_scores = baseline.score(keyed, id_column="key").withColumnRenamed(
        "score", "base_score"
    )
    scores = (
        PpmModel.fit(training, fold_case=True).score(keyed, id_column="key").distinct()
    )
    return (
        base_scores.join(scores, "key")
        .withColumn("doc_id", F.col("key.id"))
        .select(
            "doc_id",
            _is_held_out(7).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.expr("code_bits / (n_bytes + 1)").alias("bits_per_symbol"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and checksum the matching item ids."""
    documents = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return compute_benchmark_overlap(
        documents, benchmark, WINDOW_WORDS, CONTAMINATED_PERCENT
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    documents = read(spark, data_dir, "documents")
    word_counts = documents.select(
        "doc_id", "source", word_count("text").alias("n_words")
    )
    allocation = build_mixture(
        materialize(word_counts, "sizes"), F.col("n_words")
    ).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_mixture(documents: DataFrame, n_words: Column) -> Mixture:
    """Build the training mixture.

    Sampling within a source is weighted by log length to deprioritize very short documents.
    """
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return Mixture(
        documents, weights, n_words, MIX_BUDGET, MAX_COPIES, F.log1p(n_words)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents = read(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
