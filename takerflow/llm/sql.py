"""DuckDB reference SQL used by the tests to verify the archived pages and quality verdict queries."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', largest_id, NULL) AS refers_to
FROM payloads
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, md5(body) AS digest,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS times
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest(list_zip(words, words[2:], words[3:], true)) AS phrase
        FROM texts
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step)
    WHERE times > 1
    GROUP BY doc_id
),
normalised AS (
    SELECT doc_id, source, digest, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        lower(trim(regexp_replace(
            regexp_replace(line, '\pN+', '0', 'g'), '[^\pL\pM0]+', ' ', 'g'
        ))) AS form
    FROM (SELECT doc_id, source, digest, unnest(lines) AS line FROM texts)
    WHERE regexp_matches(line, '[\pL\pN]')
),
boilerplate AS (
    SELECT doc_id, count(*) AS n_lines, sum(n_words)::BIGINT AS lost
    FROM (
        FROM normalised
        QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, form)
            > greatest(3, 0.005 * count(DISTINCT digest) OVER (PARTITION BY source))
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines, 0) AS n_boilerplate_lines, coalesce(lost, 0) AS n_boilerplate_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_boilerplate_words <= n_words AS kept,
    n_boilerplate_lines, n_boilerplate_words
FROM measured
"""
