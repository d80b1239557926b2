WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word_rows AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM word_rows
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows WHERE phrase IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1))
    GROUP BY row_no
),
judged_lines AS (
    SELECT row_no, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           regexp_matches(line, '(?i)^[^\pL\pN_]*(about us|back to top|contact us|home|log in|menu'
               || '|next|next page|previous|previous page|read more|search|share|sign in|sign up'
               || '|skip to content)[^\pL\pN_]*$')
           OR len(list_filter(string_split(line, ' ')[2:],
                              lambda token: token IN ('|', '>', '»', '›', '•', '·', '/')))
               >= greatest(length(line) / 30, 2) AS is_navigation,
           length(line) <= 200 AND regexp_matches(line, '(?i)all rights reserved|cookie policy'
               || '|enable javascript|licensed under|lorem ipsum|privacy policy|released under the'
               || '|subscribe to our newsletter|terms of service|terms of use|uses? cookies')
               AS is_boilerplate,
           length(rtrim(regexp_extract(
               line, '^.*([.!?…؟।]["'')\]»“”’]*([\x20\x09-\x0D]|$)|[。！？])'), ' ')) AS finished,
           finished = 0 OR length(rtrim(line, ' ')) - finished > 0.5 * length(trim(line, ' '))
           OR len(regexp_extract_all(line, '[#*$%&|<>!?]{2,}')) >= greatest(length(line) / 40, 2)
               AS is_badly_punctuated,
           has_word AND (is_navigation OR is_boilerplate OR is_badly_punctuated) AS fails
    FROM (SELECT row_no, unnest(string_split(text, chr(10))) AS line FROM texts)
),
line_totals AS (
    SELECT row_no,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (fails) AS n_removed_lines,
           coalesce(sum(length(line)) FILTER (fails) / sum(length(line)), 0) AS lost_share,
           bool_or(has_word AND NOT fails) AS has_word_left
    FROM judged_lines
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND has_word_left AND lost_share <= 0.3 AS kept,
       n_removed_lines, lost_share
FROM texts JOIN line_totals USING (row_no) LEFT JOIN repeats USING (row_no)
