"""Those corpus queries that SQL can state, in DuckDB SQL. They compare texts where the jobs compare hashes."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"


def _word_ngrams_sql(width: str) -> str:
    """A list of each run of `width` of the `words`, as text."""
    return f"[array_to_string(words[i : i + {width} - 1], ' ') FOR i IN range(1, len(words) - {width} + 2)]"


REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(passages) AS passage, generate_subscripts(passages, 1) - 1 AS place
    FROM (SELECT doc_id, {_word_ngrams_sql("50")} AS passages FROM texts)
), repeats AS (
    SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), gone AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), intervals AS (
    SELECT doc_id, {{'start': min(place), 'end': max(place) + 1}} AS span, count(*) AS size
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM gone)
    GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, sum(size)::BIGINT AS size, list(span ORDER BY span) AS spans FROM intervals GROUP BY doc_id
), rests AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    ANTI JOIN gone USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(size, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256,
    coalesce(spans, []) AS removed
FROM texts LEFT JOIN cuts USING (doc_id) LEFT JOIN rests USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest({_word_ngrams_sql("least(len(words), 4)")}) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents) WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
"""
