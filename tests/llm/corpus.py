"""Helpers for small test corpora. All texts, pages, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.session import small_frame
from tests.comparison import assert_tables_equal

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "group",
    "count",
    "block",
    "segments",
    "signatures",
    "vector",
    "a.b",
)


def table(spark, schema, rows):
    return small_frame(spark, rows, StructType.fromDDL(schema))


def make_documents(spark, texts):
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df, *output_columns):
    """Add placeholder columns that collide with an operator's internal and output columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_extra_columns_preserved(df):
    extra_values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert extra_values == [("extra",) * len(CONFLICTING_COLUMNS)]


def collect_by_id(df, *columns, key="doc_id"):
    """Collect `columns` into a dict by `key`. Values are tuples, or scalars for a single column."""
    rows = df.select(key, *columns).toArrow().to_pylist()
    values = [tuple(row[name] for name in columns) for row in rows]
    return {
        row[key]: v if len(columns) > 1 else v[0]
        for row, v in zip(rows, values, strict=True)
    }


def make_random_words(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def reference_component_labels(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Label each node with the smallest node in its connected component, by brute force."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def write_tables(data_dir, **tables):
    """Write each table as Parquet under `data_dir` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_corpus_sql(sql, data_dir, *table_names):
    with duckdb.connect() as connection:
        for name in table_names:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_corpus_sql(actual_df, sql, data_dir, *table_names):
    """Run `sql` over `table_names` and assert that `actual_df` matches on the returned columns."""
    expected = run_corpus_sql(sql, data_dir, *table_names)
    assert_tables_equal(actual_df.select(*expected.column_names).toArrow(), expected)
