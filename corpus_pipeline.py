"""Text corpus pipeline: language identification, deduplication, benchmark decontamination and tokenisation.

Every stage takes a session, the previous stage's output and the data folder. All but the last return the
columns of the documents table; any other input column is dropped. Nulls outside `text` never cause a document
to be dropped, duplicate rows are retained until the near-deduplication stage, long texts are not truncated,
and every stage accepts an empty table.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from roadledger.llm.bpe import WordBpe, encode_and_decode
from roadledger.llm.decontamination import find_contamination
from roadledger.llm.language_id import identify_language
from roadledger.llm.line_dedup import remove_similar_lines
from roadledger.llm.near_dedup import drop_near_duplicates
from roadledger.llm.queries import (
    TOKENIZER_FILE,
    train_language_id_model,
    read_corpus_table,
    vocabulary_path,
)
from roadledger.llm.scratch import eager_shuffle_cleanup, create_scratch_folder
from roadledger.workspace import Folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or scores below `MIN_LANGUAGE_SCORE`.

    The model is trained on the documents' `lang` labels, which are left unchanged. If it learns no
    languages, every document containing a letter is kept.
    """
    model = train_language_id_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    return (
        identify_language(docs, model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars`. Drop documents that lose every line."""
    deduped_df = remove_similar_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    return deduped_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents whose five-word shingles are at least 80% similar."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Documents without words are kept."""
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with hashes of the ids and decoded text. Null text has no tokens."""
    encoded_df = encode_and_decode(
        docs, WordBpe.from_file(vocabulary_path(TOKENIZER_FILE))
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "packed_ids", *digests
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final stage's output.

    Each stage's output is checkpointed as Parquet and read back for the next. With an `output_dir`, the
    checkpoints persist there, and a rerun over the same documents resumes after the last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    root = Folder(spark, output_dir or create_scratch_folder(spark))
    for name, stage in STAGES:
        if not root.exists(f"{name}.json"):
            # Use a unique folder per attempt so that an interrupted attempt's output is never overwritten.
            table = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(), eager_shuffle_cleanup(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{root.path}/{table}")
            root.create_json(f"{name}.json", {"table": table})
        docs = spark.read.parquet(
            f"{root.path}/{root.read_json(f'{name}.json')['table']}"
        )
    return docs
