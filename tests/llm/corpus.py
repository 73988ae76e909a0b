"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.llm.tables import SCHEMAS
from skerry.runtime import create_small_df

SYLLABLES = {
    "aa": ("ta", "ri", "mo", "na", "ke", "lu", "si"),
    "bb": ("sch", "ung", "er", "ach", "ö", "ein", "tz"),
}
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key row count size draw origin name level bucket shard rank marks score rate copies template page content offset"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: str = "edit") -> str:
    return " ".join(
        f"{tag}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def generate_junk_text(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


def documents(spark, rows, schema: str = "doc_id BIGINT, text STRING") -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    unorderable_col = F.create_map(F.lit("a"), F.lit(1))
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS}
        | {"tags": unorderable_col}
    )


def write_corpus(corpus_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_statement(statement: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with normal and junk documents, followed by every edge case the operators support."""
    long_text = generate_text(1, 40_000)
    texts = [
        *(
            (
                generate_junk_text(n, 60)
                if n % 4 == 0
                else generate_text(n, 80, "bb" if n % 3 == 0 else "aa")
            )
            for n in range(120)
        ),
        None,
        None,
        "",
        " \t\r\n",
        "x",
        "12 34 !!",
        "a b \U0001f600 é İ \x00 <|endoftext|> `tick`",
        long_text,
        long_text.replace(" ", " \n "),
        replace_words(long_text, 39_999),
        "z" * 30_000,
        *[generate_text(2, 80)] * 3,
        replace_words(generate_text(2, 80), 0),
        # Synthetic PII, preceded by a character outside the Basic Multilingual Plane.
        "\U0001f600 mail a.b@example.com, host 10.0.0.256 or 10.0.0.1, pay 4111 1111 1111 1111, call +1 (555) 555-0100",
    ]
    sources = ["web"] * 5 + ["Books", "code", "é", None]
    docs = [
        {
            "doc_id": 7 * i - 20,
            "text": text,
            "lang": None if i % 11 == 0 else "bb" if i % 3 == 0 and i % 4 else "aa",
            "source": sources[i % len(sources)],
        }
        for i, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": 7 * n - 20, "quality": None if n == 5 else int(n % 4 > 0)}
        for n in range(124)
    ]
    bodies = [
        None,
        "",
        None,
        "<p>é\r\n\r\nWARC/1.1</p>",
        *["<p>same</p>"] * 3,
        long_text,
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: revisit", "http://é.example/a b"]
    pages = [
        {"page_id": 3 - i, "url": urls[i % 4], "html": html}
        for i, html in enumerate(bodies)
    ]
    return {
        "documents": docs,
        "labels": [*labels, {"doc_id": 10**12, "quality": 0}],
        "pages": pages,
    }
