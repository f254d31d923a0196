"""DataFrame builders and synthetic text generators for testing the training-data operators."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_word_rng = random.Random(0)
_ALPHABET = string.ascii_lowercase + "éü"
WORDS = sorted(
    {
        "".join(_word_rng.choices(_ALPHABET, k=_word_rng.randint(2, 8)))
        for _ in range(1500)
    }
)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id block bucket chat copies draw fingerprint ids label part row sketch size start vector with.dot".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(map(tuple, rows), pa.struct(schema)))
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], F.lit("extra"))
    )


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def find_connected_components(
    ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int, bool]]:
    """Return each node's ID, its degree, the minimum ID in its component, and whether it has that minimum ID."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    endpoints = [node for edge in edges for node in edge]
    return sorted(
        (
            node,
            endpoints.count(node),
            min(components[node]),
            node == min(components[node]),
        )
        for node in ids
    )
