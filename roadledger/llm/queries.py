"""Queries that apply each operator to a full table in a data directory, returning one row per document or page."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from roadledger.llm.bpe import WordBpe, encode_and_decode
from roadledger.llm.decontamination import find_contamination
from roadledger.llm.documents import held_out
from roadledger.llm.language_id import (
    PieceModel,
    fit_piece_model,
    identify_language,
    read_pieces,
)
from roadledger.llm.line_dedup import remove_similar_lines
from roadledger.llm.lm_scoring import score_documents
from roadledger.llm.near_dedup import TensoredMinHash, find_near_duplicates
from roadledger.llm.pii_surrogates import replace_personal_data
from roadledger.llm.quality import fit_label_model, score_quality, measure_signals
from roadledger.llm.scratch import create_scratch_folder, materialise_and_free_shuffles
from roadledger.llm.substring_dedup import remove_repeated_passages
from roadledger.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from roadledger.llm.warc_pages import pages_to_records, records_to_pages
from roadledger.sources.tables import table_path

log = logging.getLogger(__name__)

PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
# This key is public, so use it only for demos on synthetic data.
DEMO_KEY = "roadledger trial key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_language_id_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> PieceModel:
    """Train a language identification model on the 80% training split."""
    return fit_piece_model(
        docs.filter(~held_out(5)),
        read_pieces(vocabulary_path(PIECES_FILE, tokenizer_dir)),
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fitted on the 90% training split."""
    scored = score_documents(
        _read_document_texts(spark, data_dir), training=~held_out(10)
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id",
        held_out(10).alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, train_language_id_model(docs, tokenizer_dir))
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Return each document's text with PII replaced, along with the entity kinds and surrogates used.

    The secret `key` defaults to the ROADLEDGER_SURROGATE_KEY environment variable, then to the public demo key.
    """
    if not (key := key or os.environ.get("ROADLEDGER_SURROGATE_KEY")):
        log.warning(
            "ROADLEDGER_SURROGATE_KEY is not set, so surrogates derive from the public trial key"
        )
    replaced = replace_personal_data(
        _read_document_texts(spark, data_dir), key or DEMO_KEY
    )
    n_entities = size("entities").cast("long").alias("n_entities")
    return replaced.select(
        "doc_id", col("surrogate_text").alias("text"), n_entities, "entities"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, whether it is kept, and its probability of being good."""
    signals = materialise_and_free_shuffles(
        measure_signals(_read_document_texts(spark, data_dir)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(signals, fit_label_model(signals)).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are at least 80% similar to an earlier line in the corpus."""
    deduplicated = remove_similar_lines(
        _read_document_texts(spark, data_dir), percent=80
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        col("kept_text").alias("text"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return the removed spans and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "removed",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = WordBpe.from_file(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encode_and_decode(_read_document_texts(spark, data_dir), tokenizer).select(
        "doc_id", "n_tokens", *digests
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, a digest of the matched items, and the spans."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "spans"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to gzipped WARC files, normalise them into `output_dir`, and read them back through the index."""
    archives = write_archives(
        pages_to_records(read_corpus_table(spark, data_dir, "pages")),
        create_scratch_folder(spark),
    )
    folder = output_dir or create_scratch_folder(spark)
    normalise_archives(archives, folder)
    pages = records_to_pages(read_records(read_index(spark, folder)))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (80% similarity on four-word shingles) and whether it is kept."""
    clustered = find_near_duplicates(
        _read_document_texts(spark, data_dir),
        TensoredMinHash(shingle_words=4),
        percent=80,
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")
