"""DuckDB reference SQL for the exact (non-approximate) results of the corpus queries."""

WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz')"""

BASE_NOTICES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
places AS (
    SELECT doc_id, place - 1 AS word,
           CASE WHEN w[place:place + 1] = ['mit', 'license'] THEN 'mit'
                WHEN w[place:place + 1] = ['apache', 'license'] THEN 'apache'
                WHEN w[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT *, unnest([i FOR i IN range(1, len(w)) IF w[i] IN ('mit', 'apache', 'general')])
                    AS place FROM split)
    WHERE label IS NOT NULL)
SELECT doc_id, len(w) AS n_words, count(label) AS n_base, min(word) AS first_word,
       max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(w)"""

BASE_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, text, {WORDS_SQL} AS w,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS start,
           unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, len(w) - 1)]) AS words
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) s(step)
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""

DEDUPLICATE_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, {WORDS_SQL} AS w FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
later AS (
    SELECT *, place + 19 <= n
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows),
covered AS (
    SELECT *, bool_or(is_later) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM later)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
