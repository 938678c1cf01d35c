"""Command-line entry point for the corpus queries: `python -m roadledger.llm QUERY DATA --parquet OUT`."""

from roadledger.cli import main
from roadledger.llm import queries

COMMANDS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.lm_scores,
    queries.surrogate_texts,
    queries.deduplicated_lines,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.token_digests,
    queries.archived_pages,
)

if __name__ == "__main__":
    main(queries={query.__name__: query for query in COMMANDS})
