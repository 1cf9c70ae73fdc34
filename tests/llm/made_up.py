"""Small synthetic corpora for the tests, including toxic and low-quality text."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from doorpulse.sources.tables import table_path
from tests.made_up import table

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "fingerprint",
    "rows",
    "leading",
    "text_hash",
    "key",
    "block",
    "length",
    "count",
    "host",
)
INSULTS = ("blockhead", "nincompoop", "dunderpate", "lackwit")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu ne pi ro su ta ve".split()
_STOP_WORDS = "the of and a to in is it".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, grouped into sentences of up to eight words."""
    words = generate_words(rng, n_words)
    return " ".join(
        f"{' '.join(words[start : start + 8]).capitalize()}."
        for start in range(0, n_words, 8)
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a three-partition documents DataFrame, with extra columns that collide with internal column names."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": doc_id, "text": text, **dict.fromkeys(CONFLICTING_COLUMNS, "extra")}
        for doc_id, text in zip(ids, texts)
    ]
    return table(spark, rows, with_conflicting_columns(DOCUMENTS_SCHEMA)).repartition(3)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    records = [
        dict(zip(("page_id", "url", "html"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    return table(
        spark,
        records,
        with_conflicting_columns("page_id long, url string, html string"),
    ).repartition(3)


def labels(spark: SparkSession, labels_by_id: dict[int, int | None]) -> DataFrame:
    return table(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in labels_by_id.items()],
        "doc_id long, label int",
    )


def with_conflicting_columns(schema: str) -> str:
    return ", ".join([schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)])


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()
