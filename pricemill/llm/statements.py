"""Reference SQL, in the DuckDB dialect, for the purely rule-based output columns of the queries."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule
FROM parts
"""

# Water-filling allocation: with the sources sorted by when they reach their cap, each gives a candidate
# level that assumes only the preceding sources are capped. The final level is the maximum candidate.
SOURCE_TARGETS_SQL = f"""
WITH sized AS (
    SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BASE_SPAN_COUNTS_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')) AS n_email,
       len([ip FOR ip IN regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}')
            IF list_max(string_split(ip, '.')::DOUBLE[]) <= 255]) AS n_ip,
       len([digits FOR digits IN [regexp_extract_all(reverse(card), '[0-9]')::INT[]
                                  FOR card IN regexp_extract_all(text, '[0-9]([ -]?[0-9])+')]
            IF len(digits) BETWEEN 13 AND 19
               AND list_sum([if(i % 2 = 0, 2 * d % 10 + d // 5, d) FOR d, i IN digits]) % 10 = 0]) AS n_card,
       len([phone FOR phone IN regexp_extract_all(text, '\+[0-9][ ().0-9-]+[0-9]')
            IF len(regexp_extract_all(phone, '[0-9]')) BETWEEN 9 AND 15]) AS n_phone
FROM texts
"""

BASE_QUALITY_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest([{{'start': i, 'content': words[i:i + 7]}} FOR i IN range(1, len(words) - 6)], max_depth := 2)
    FROM parts
), repeated AS (
    SELECT row_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1
), covered AS (
    SELECT row_no, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (row_no)
"""

RECORD_TYPES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""
