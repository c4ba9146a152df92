"""Simple DuckDB SQL reference implementations that define the expected results of the corpus queries."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH sited AS (
    SELECT *, row_number() OVER () AS page, coalesce(source, '') AS site,
        count(*) OVER (PARTITION BY coalesce(source, '')) AS site_pages,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT page, site, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM sited)),
counted AS (SELECT *, count(DISTINCT page) OVER (PARTITION BY site, trimmed) AS n_pages FROM lines),
judged AS (SELECT *, trimmed <> '' AND n_pages >= 3 AND 100 * n_pages > site_pages AS goes FROM counted),
cleaned AS (
    SELECT page, count(*) FILTER (goes) AS n_lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS rest
    FROM judged GROUP BY page)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN rest END AS text, lang, source, length(rest) AS n_chars, n_lines_removed
FROM sited JOIN cleaned USING (page)
"""

BASE_QUALITY_MEASUREMENTS = rf"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS document, coalesce(text, '') AS body,
        {_WORDS_SQL.format("body")} AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT document, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY document ORDER BY place)),
repeated AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY document, phrase) > 1),
covered AS (
    SELECT document, count(DISTINCT place) AS n_covered
    FROM (SELECT document, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY document)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (document)
"""

WORD_FREQUENCY_SCORES = f"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS document,
        xor(4294967295, list_reduce(
            flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)
        ) % 10 = 0 AS held_out,
        list_append({_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)}, '') AS tokens
    FROM documents),
used AS (SELECT doc_id, document, held_out, unnest(tokens) AS token FROM split),
counts AS (SELECT token, count(*) AS uses FROM used WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (n_distinct + 1)))) AS base_score
FROM used LEFT JOIN counts USING (token), totals
GROUP BY doc_id, document, held_out, train_tokens
"""
