"""DuckDB SQL reference queries for the results of ``llm.queries``, or for their exactly comparable columns."""

from faremill.llm.text import WORD

_WORDS = f"SELECT *, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), referred AS (
    SELECT *, if(payload_bytes >= 1000 AND page_id < latest, latest, NULL) AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM ({_WORDS})
), windows AS (
    SELECT *, if(count(*) OVER onwards = 50, sha256(string_agg(word, ' ') OVER onwards), NULL) AS passage
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
