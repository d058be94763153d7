"""Reference DuckDB SQL for the corpus queries, covering the columns expressible in plain SQL."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

SIMILAR_DOCUMENTS = rf"""WITH RECURSIVE {_TEXTS_CTE},
worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS words
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own)
        AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM worded)
    WINDOW own AS (PARTITION BY doc_id ORDER BY i)
    QUALIFY i = 0 OR i + 3 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT own, other, shared = a.size AND shared = b.size AS is_copy
    FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) WHERE own <> other GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = own JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.own = reached.other)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE own = doc_id) AS n_links,
    least(doc_id, (SELECT min(other) FROM links WHERE own = doc_id AND is_copy)) AS copy_of
FROM sizes"""

URL_RULE_VERDICTS = f"""
WITH rules(rule_verdict, rule_host, rule_path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parsed AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("parts.h")} AS host, parts.p AS path
    FROM (
        SELECT *, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS parts
        FROM pages))
SELECT page_id, host, path, rule_host || rule_path AS rule, rule_verdict AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1"""

QUALITY_MEASURES = rf"""WITH {_TEXTS_CTE},
worded AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM texts),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM worded)
    QUALIFY i + 8 <= n),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 8))
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1))
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded
LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY ALL) USING (doc_id)"""

LICENSE_PHRASES = rf"""WITH {_TEXTS_CTE},
worded AS (
    SELECT doc_id,
        regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
places AS (
    SELECT doc_id, i, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own, '') AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM worded)
    WINDOW own AS (PARTITION BY doc_id ORDER BY i)),
phrases(phrase, label) AS (VALUES
    ('cc by ', 'cc-by'), ('general public license ', 'gpl'), ('all rights reserved ', 'reserved')),
found AS (
    SELECT doc_id, count(*) AS n, min(i) AS first_word, max(i) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS joined
    FROM places JOIN phrases ON starts_with(ahead, phrase) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
    coalesce(joined, '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)"""
