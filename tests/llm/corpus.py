"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion ly".split(),
    "de": "sch ein ung ich keit ver be ge ü ä ö zu pf tz au".split(),
    "es": "ción os as que mente ado ez ll ñ ó í ja rr ue ga".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    bucket component_id copies count digest group hit ids key length lot n_hit n_links node offset
    ranked repeat row score shard size slot spans start text_hash vector word
""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CLASHING_NAMES if name not in df.columns}
    )


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang])`` tuples, plus columns that test name clashes."""
    schema = pa.schema(
        {id_column: pa.int64(), "text": pa.string(), "lang": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table)).coalesce(3)


def connected_components(
    node_ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    component_ids = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
