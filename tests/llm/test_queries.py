"""Test the predefined corpus queries on the sample tables."""

import hashlib
import re
import struct
import zlib
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadledger.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm import test_decontamination, test_line_dedup, test_lm_scoring
from tests.llm.corpus import vocabulary_file


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def in_fold(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


@pytest.fixture(scope="module")
def documents(tiny_dir):
    return read(tiny_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["passages", "groups", "pages"],
)
def test_rows_match_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_lm_scores_use_ninety_percent_training_split(spark, tiny_dir, documents):
    training_texts = [text for doc_id, text in documents if not in_fold(doc_id, 10)]
    unigram_scores = test_lm_scoring.brute_force_lm_scores(documents, training_texts, 1)
    expected = [
        (doc_id, in_fold(doc_id, 10), *base_metrics)
        for doc_id, _, *base_metrics, _ in unigram_scores
    ]
    assert_same_rows(
        queries.lm_scores(spark, tiny_dir).drop("score", "perplexity"), expected
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    languages = dict(read(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, in_fold(doc_id, 5)) for doc_id in languages],
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.quality_verdicts(spark, sample_dir).collect()
        if not row.base_failed
    ]
    for label in (0, 1):
        assert (
            mean(row.kept == label for row in rows if labels.get(row.doc_id) == label)
            > 0.95
        )


def test_all_pii_is_replaced_with_surrogates(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|[0-9a-fA-F]{40}"
    )
    texts = dict(read(sample_dir, "documents", "doc_id", "text"))
    rows = queries.surrogate_texts(spark, sample_dir).collect()
    before, after = (
        set(pii_pattern.findall("\n".join(corpus)))
        for corpus in (texts.values(), (row.text for row in rows))
    )
    assert len(before) == len(after) > 0 and not before & after
    assert all((row.text == texts[row.doc_id]) == (row.n_entities == 0) for row in rows)


def test_deduplicated_lines_match_brute_force(spark, tiny_dir, documents):
    expected = [
        (doc_id, *result)
        for doc_id, _, *result in test_line_dedup.brute_force_line_dedup(documents, 80)
    ]
    assert_same_rows(queries.deduplicated_lines(spark, tiny_dir), expected)


def test_token_digests_match_reference(spark, tiny_dir, documents):
    reference_tokenizer = Tokenizer.from_file(vocabulary_file(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in documents:
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.token_digests(spark, tiny_dir), expected)


def test_benchmark_overlap_matches_brute_force(spark, tiny_dir, documents):
    reference_rows = test_decontamination.brute_force_decontamination(
        documents, read(tiny_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), contaminated, spans)
        for *counts, spans, ids, contaminated in reference_rows
    ]
    assert any(row[-2] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, tiny_dir), expected)
