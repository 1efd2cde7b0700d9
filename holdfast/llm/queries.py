"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``benchmark`` (item_id, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    compression,
    decontamination,
    jaccard,
    licenses,
    mixing,
    paragraphs,
    quality,
    sharding,
    token_files,
    toxicity,
)
from holdfast.llm.corpus import with_ids
from holdfast.sources.scratch import new_scratch_folder

SHARDS = 40
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
TOKENIZER, END_ID = "word_bpe_49k.json", 2

# Maps each label to (number of folds, fold excluded from training).
HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(label: str) -> Column:
    """Return a predicate that matches documents in the held-out test fold for ``label``."""
    n_folds, test_fold = HELD_OUT_FOLDS[label]
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == test_fold


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents that are not held out."""
    labels = read(spark, folder, "labels").filter(~held_out(label))
    return labels.select("doc_id", F.col(label).alias("label"))


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with word 4-gram Jaccard similarity >= 85%."""
    return jaccard.JaccardJoin(
        read(spark, folder, "documents"), width=4, percent=85
    ).components()


def compression_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratios, and whether it passes the rules."""
    return compression.evaluate_compression_rules(read(spark, folder, "documents"))


def language_classifier(
    spark: SparkSession, folder: str, max_labelled: int = 50_000
) -> mixing.DomainClassifier:
    """Fit a language classifier on a random sample of up to ``max_labelled`` labelled documents."""
    sampled_labels = (
        read(spark, folder, "labels").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    labelled_docs = with_ids(read(spark, folder, "documents"), sampled_labels)
    examples = labelled_docs.select("text", F.col("lang").alias("domain"))
    return mixing.DomainClassifier.fit(examples, list(LANGUAGE_WEIGHTS))


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posterior and its sampling rate for the target weights."""
    docs = read(spark, folder, "documents")
    classifier = language_classifier(spark, folder)
    return mixing.fit_mixture(docs, classifier, LANGUAGE_WEIGHTS).rates


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes. ``slot`` is the position within a shard."""
    store = sharding.SlotMapStore(spark, new_scratch_folder(spark, "slot-map"))
    return sharding.assign_shards(
        read(spark, folder, "documents"), store, SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read(spark, folder, "documents")
    model = toxicity.ToxicityModel.fit(docs, training_labels(spark, folder, "toxic"))
    return model.score(docs).select(
        "doc_id",
        held_out("toxic").alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different parameters."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    return decontamination.contamination_report(docs, benchmark)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document names (``base_labels``) or names and states (``labels``)."""
    mention_starts = F.col("mentions.first_word")
    return licenses.scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(mention_starts).alias("first_word"),
        F.array_max(mention_starts).alias("last_word"),
        F.array_join(licenses.distinct_labels(F.col("mentions")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of outranking the quality threshold, and held-out flag."""
    docs = read(spark, folder, "documents")
    labels = training_labels(spark, folder, "quality")
    return quality.score_quality(docs, labels).select(
        "doc_id",
        held_out("quality").alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to a scratch folder and read back each document's offset and checksum.

    Args:
        tokenizer_dir: The folder containing ``TOKENIZER``. Defaults to the ``TOKENIZER_DIR``
            environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    output_dir = new_scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, output_dir, tokenizer_file, END_ID)
    tokenized = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, length and checksum in the corpus's binary token files."""
    return tokenize_documents(read(spark, folder, "documents"))


def paragraph_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    return paragraphs.remove_duplicate_spans(read(spark, folder, "documents"))
