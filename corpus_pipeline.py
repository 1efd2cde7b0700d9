"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
``documents``, ``labels`` and ``benchmark``. All but the last return the columns of ``documents``
and drop any others. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import decontamination, jaccard, mixing, quality, queries
from holdfast.llm.corpus import deduplicate_by_id, without_ids
from holdfast.sources.scratch import materialize


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the text that sorts last."""
    return deduplicate_by_id(docs, "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality ranker's threshold."""
    docs = _deduplicate_by_id(docs)
    scores = quality.score_quality(
        docs, queries.training_labels(spark, sf_dir, "quality")
    )
    return without_ids(docs, scores.filter("NOT kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity of word 5-grams)."""
    return jaccard.drop_near_duplicates(_deduplicate_by_id(docs), width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question, verbatim or with different parameters."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(_deduplicate_by_id(docs), benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture that matches the target language weights without upsampling."""
    docs = _deduplicate_by_id(docs)
    classifier = queries.language_classifier(spark, sf_dir)
    return mixing.fit_mixture(
        docs, classifier, queries.LANGUAGE_WEIGHTS, max_rate=1.0
    ).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write binary token files and return each document's offset, length and checksum."""
    return queries.tokenize_documents(_deduplicate_by_id(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
