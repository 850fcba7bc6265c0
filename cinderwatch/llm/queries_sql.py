"""Independent DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""

EXACT_DUPLICATES = f"""
WITH normalised AS (SELECT doc_id, translate(coalesce(text, ''), {_LOWER_ASCII}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

# Reproduces the counts from `quality_verdicts`, but not its verdict.
QUALITY_COUNTS = f"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS eight FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY row_no, eight) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place - back) AS n FROM repeated, range(8) AS steps(back) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_no)
"""
