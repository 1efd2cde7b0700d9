"""Synthetic texts and document tables for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.small import create_small_table
from tests.support import records

SYLLABLES = "ka lo mi ne pu ra si to vu we xa yo zu be di fo ga hi ju ce".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key count size score kept label rate copies domain posterior tokens template at bucket "
    "component fingerprint shard virtual_slot features strength start part row n_words item_id"
).split()


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a single line of random lowercase words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = random_text(-1, 150_000)

# Null, empty, blank, short, very long and non-ASCII texts, a duplicate row, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, LONG_TEXT),
    (6, "x" * 70_000),
    (7, "ÉCOLE École 東京 naïve 🙂 a\x00b\x1cc d"),
    (8, random_text(8, 80)),
    (8, random_text(8, 80)),
    (-(2**62), "far below zero"),
    (2**63 - 1, "far above zero"),
    (None, random_text(9, 80)),
]
EDGE_CASE_IDS = {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {None}


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned (doc_id, text) DataFrame with extra columns to expose name conflicts."""
    df = create_small_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_label_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, label) rows."""
    return create_small_table(spark, rows, "doc_id long, label int")


def collect_by_id(df: DataFrame) -> dict:
    """Collect a small DataFrame into row dictionaries keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in records(df)}


def plain_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_shingles(words: Sequence[str], width: int) -> set[tuple[str, ...]]:
    """Return the set of word n-grams; non-empty input shorter than ``width`` yields one shingle."""
    if 0 < len(words) < width:
        return {tuple(words)}
    return set(zip(*(words[offset:] for offset in range(width))))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def runs_python(plan: str) -> bool:
    """Return whether a physical plan contains operators that run in Python workers."""
    return bool(re.search("Python|Pandas|InArrow", plan))
