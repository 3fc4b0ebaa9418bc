WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS site_pages, doc_id, text, source,
           string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT page, site_pages, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM numbered
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages FROM trimmed
), kept AS (
    SELECT page, string_agg(line, chr(10) ORDER BY line_no) AS kept_text, count(*) AS kept_lines
    FROM counted
    WHERE content = '' OR pages < 3 OR 10 * pages <= site_pages
    GROUP BY page
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(kept_text, '')) AS text, source, coalesce(len(lines), 0) AS n_lines,
       coalesce(len(lines), 0) - coalesce(kept_lines, 0) AS n_removed_lines
FROM numbered LEFT JOIN kept USING (page)
