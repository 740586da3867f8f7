"""Small document tables for the operator tests: real ones from the test tables, and odd rows."""

from __future__ import annotations

import os

import duckdb

from tests.conftest import table_dir

# Columns that operators also use inside; they must neither clash nor matter.
EXTRA = "id long, rank string, digest string, bucket string, _group int, words int, n int, _row int, _kept string, document string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}"


def table_texts(name: str = "sf0.001") -> list[tuple[int, str | None]]:
    path = os.path.join(table_dir(name), "documents.parquet")
    return duckdb.sql(f"select doc_id, text from read_parquet('{path}') order by doc_id").fetchall()


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: missing, empty, blank, long, repetitive, not ASCII, and equal ones."""
    passage = " ".join(f"word{i * 7919 % 1000}" for i in range(60))
    return [
        None, "", " \t\n ", "one", "two words", "a" * 5000, "ab " * 3000, passage, passage, f"Before it. {passage} After it.",
        f"{passage}\n{passage}", "日本語のテキスト " * 40, "naïve café 🙂 " * 30, "x<|endoftext|>y  z <|endoftext|>", "\x1c\x85  \x00 end",
        "Line\nLine\n\nLine \nother\n", "#*$%&|<> " * 5, " ".join(f"w{i}" for i in range(30_000)),
    ]


def documents(spark, texts: list[tuple[int | None, str | None]]):
    rows = [(i, t, ("en", "de", None)[n % 3], "src0", 0, 1, "r", "d", "b", 2, 3, 4, 5, "k", "d") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def mixed_texts() -> list[tuple[int, str | None]]:
    """The smallest test table, followed by the odd texts."""
    rows = table_texts()
    return rows + [(10_000 + i, text) for i, text in enumerate(odd_texts())]
