"""Clean binary labels keyed by ``doc_id`` and draw bounded samples for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring non-binary values. Conflicts resolve to 1."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_per_class(
    labels: DataFrame, max_rows: int, seed: int
) -> tuple[list[int], list[int]]:
    """Sample negative and positive ids, up to ``max_rows // 2`` per class, in random order."""
    valid_labels = clean_labels(labels)
    sort_keys = (F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    negatives, positives = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .take(max_rows // 2)
        for label in (0, 1)
    )
    return [row.doc_id for row in negatives], [row.doc_id for row in positives]
