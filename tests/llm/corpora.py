"""Builders for small test corpora. All words and documents in these tests are synthetic."""

from collections.abc import Hashable, Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus two that need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "KEY key_ node size buckets group payload computed gone blob cell copy line number document "
    "vector label id aside _word _bits _salt _salts a.b odd`name"
).split()


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **extra_columns
):
    """Create documents in three partitions. IDs default to 0..n-1; extra columns are strings."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.utf8())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_preserves_conflicting_columns(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        (edited_words[index],) = random_words(rng, 1)
    return edited_words


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    start_indices = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in start_indices}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
