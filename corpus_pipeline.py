"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` with the schema unchanged. Token files are written to
``spark.foldwise.tokens.dir`` if set, otherwise to a new path under the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm import queries
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.rows import word_count
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.runtime import materialize

OUTPUT_SETTING = "spark.foldwise.tokens.dir"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return queries.train_language_classifier(docs).drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark items."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, queries.WINDOW_WORDS, queries.CONTAMINATED_PERCENT
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return queries.build_mixture(docs, word_count("text")).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location in them."""
    return queries.token_file_round_trip(docs, spark.conf.get(OUTPUT_SETTING, None))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
