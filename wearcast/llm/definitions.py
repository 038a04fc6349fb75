"""Reference DuckDB SQL for selected corpus reports, sharing no code with the Spark jobs."""

LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT source, content, true AS goes
    FROM trimmed JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE content <> ''
    GROUP BY source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.01
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS kept,
        count(*) AS n_lines, count(goes) AS n_lines_removed
    FROM trimmed LEFT JOIN boilerplate USING (source, content)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT *, if(place + 34 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(run) OVER (PARTITION BY run) > 1 AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""
