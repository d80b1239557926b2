WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL
          SELECT item_id, true, text FROM benchmark)
),
runs AS (
    SELECT row_no, id, is_item, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, id, is_item, len(words) AS n_words,
                 unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
),
windows AS (
    SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
),
hits AS (
    SELECT row_no, count(DISTINCT covered) AS n_hit,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + size)) AS covered
          FROM (SELECT row_no, place, size, run[:size] AS run
                FROM runs JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(run)
                WHERE NOT is_item)
          JOIN windows USING (run))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
