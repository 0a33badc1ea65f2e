"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "document content range run cut kept size rate seed weight target pos col node bucket component draw n_words "
    "failed_bits score label hits position number state part"
).split()


def generate_prose(seed: int, num_words: int, sentence: int = 9) -> str:
    """Generate text from random synthetic words, with ``sentence`` words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + sentence]).capitalize() + "."
        for i in range(0, num_words, sentence)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "a b c d",
    " a  b\tc\nd ",
    "a a a a a a",
    "x\n\nx\n \nx\r\nx\n",
    "no\u00a0break\u2003em\x1cfile\x85next \x00 nul",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße 😀😀 漢字かな",
    "#1 *star* $5 100% a&b a|b <tag> it's we'll 'quoted' (x)...",
    "<|endoftext|> in a text, <|ENDOFTEXT|> and x<|startoftext|>y",
    "w" * 70_000,
    generate_prose(1, 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    return [
        (doc_id, text, [None, "a", "b"][doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def assert_columns_unchanged(result_df: DataFrame, input_df: DataFrame) -> list[dict]:
    """Assert that the schema and the values from ``with_conflicting_columns`` are preserved, and return the rows."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def read_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{table_name}.parquet")).to_pylist()
