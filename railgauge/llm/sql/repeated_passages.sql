WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
runs AS (
    SELECT row_no, doc_id, place, word,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
),
judged AS (
    SELECT row_no, place, word,
           coalesce(len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id, false)
               AS starts_repeat
    FROM runs
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (FROM judged
          QUALIFY NOT bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place
                                                   ROWS BETWEEN 12 PRECEDING AND CURRENT ROW))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
