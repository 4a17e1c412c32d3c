-- Counts of every filter order by running all orders over all documents.
WITH RECURSIVE words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), judged AS (
    SELECT d.part,
           [len(w) < 50,
            100 * len(list_distinct(w)) < 65 * len(w),
            100 * length(regexp_replace(d.text, '[^A-Z]', '', 'g')) > 5 * length(d.text),
            regexp_matches(d.text, '[#$%&*|]'),
            d.doc_id > min(d.doc_id) OVER (PARTITION BY d.text)] AS fails,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM words d LEFT JOIN labels l USING (doc_id)
), orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || f FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) t(f) WHERE NOT contains(filter_order, f)
), steps AS (
    SELECT filter_order, step, instr('ABCDE', filter_order[step]) AS own,
           [instr('ABCDE', x) FOR x IN string_split(filter_order[1:step - 1], '') IF x <> ''] AS earlier
    FROM orders, range(1, 6) t(step) WHERE length(filter_order) = 5
), cells AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM judged GROUP BY ALL
), flagged AS (
    SELECT part, filter_order, step, own, n, good, toxic, fails[own] AS f,
           len([1 FOR k IN earlier IF fails[k]]) > 0 AS gone, len([1 FOR x IN fails IF x]) AS n_fails
    FROM cells, steps
), counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT f), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND f), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND f), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (f AND n_fails = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND f), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND f), 0)::BIGINT AS toxic_lost
    FROM flagged GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
