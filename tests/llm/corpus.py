"""Small synthetic corpora and helpers for the tests."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadledger.functions.names import column

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "_fields _key _found _new _text _others block tag others doc_key seniority node group row place line names "
    "kind value page payload content count found a.b"
).split()


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def random_words(rng: random.Random, length: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(300)}"
        ] * rng.randrange(2)
    return words


def make_edge_case_documents(first_id: int, long_words: int = 30_000) -> list[Document]:
    """Build documents with nulls, empty texts, unusual whitespace, duplicate rows and IDs, and a repeated long text."""
    rng = random.Random(first_id)
    base_text, other_text, long_text = (
        " ".join(random_words(rng, length)) for length in (70, 70, long_words)
    )
    whitespace_text = " Ünï code\tTAB\x0bVT\x0cFF\r\nİß 𝔘  em\x1c "
    texts = [
        None,
        "",
        " \t\n\r ",
        "one",
        "ONE",
        whitespace_text,
        "echo " * 200,
        long_text,
        long_text,
    ]
    duplicate_id_docs = [
        (first_id - 1, base_text),
        (first_id - 1, base_text),
        (first_id - 1, other_text),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_docs,
        (None, base_text),
        (None, None),
        (None, "no id at all"),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with the internal columns and with `output_columns`."""
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in (*_INTERNAL_COLUMN_NAMES, *output_columns)
        }
    )


def check_and_collect(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that input columns named like internal ones are unchanged, then return `columns` as row tuples."""
    rows = (
        result_df.select(*map(column, (*columns, *_INTERNAL_COLUMN_NAMES)))
        .toArrow()
        .to_pylist()
    )
    assert all(
        row[name] == f"own {name}" for row in rows for name in _INTERNAL_COLUMN_NAMES
    )
    return [tuple(row[name] for name in columns) for row in rows]
