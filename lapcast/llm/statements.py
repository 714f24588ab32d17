"""What some of the queries compute, stated independently in plain SQL for DuckDB. The tests compare the two."""

REMAINING_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM split
LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words FROM kept GROUP BY doc_id
) USING (doc_id)
"""
