"""Reference DuckDB SQL for the two corpus audits, written for clarity rather than scale."""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
used AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term) GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
            // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
        string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
),
docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS MATERIALIZED (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        list_distinct([
            CASE WHEN len(words) < 200 THEN 'A' END,
            CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
            CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
            CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
            CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
        ]) AS fails
    FROM docs
),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT gone AND NOT failing) AS kept, count(*) FILTER (failing AND NOT gone) AS removed,
        count(*) FILTER (failing AND gone) AS redundant, count(*) FILTER (fails = [letter]) AS unique_fails,
        count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
        count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost
    FROM (SELECT *, list_contains(fails, letter) AS failing, list_has_any(fails, earlier) AS gone FROM judged, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted"""
