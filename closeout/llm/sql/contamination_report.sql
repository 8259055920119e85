WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {{words_of_text}} AS words FROM benchmark
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {{words_of_text}} AS words FROM documents
), item_windows AS (
    SELECT item, item_id, start, width, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM (SELECT *, row_number() OVER () AS item, least(len(words), 10) AS width FROM items WHERE len(words) > 0),
        unnest(range(1, len(words) - width + 2)) AS starts(start)
), doc_words AS (
    SELECT doc, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS start FROM docs
), doc_windows AS (
    SELECT doc, start, width, string_agg(word, ' ') OVER (
        PARTITION BY doc, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM doc_words, (SELECT DISTINCT width FROM item_windows)
), found AS (
    SELECT doc, item, item_id, width, d.start, d.start - i.start AS shift
    FROM doc_windows AS d JOIN item_windows AS i USING (phrase, width)
), hits AS (
    SELECT doc, count(DISTINCT position) AS n_hit FROM found, unnest(range(start, start + width)) AS words(position)
    GROUP BY doc
), quotes AS (
    SELECT doc, item_id, count(*) + width - 1 AS length
    FROM (SELECT *, start - row_number() OVER (PARTITION BY doc, item, shift ORDER BY start) AS run FROM found)
    GROUP BY doc, item, item_id, shift, run, width
), quoted AS (
    SELECT doc, count(*) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS item_ids, max(length) AS longest
    FROM (SELECT doc, item_id, max(length) AS length FROM quotes GROUP BY doc, item_id) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_quote
FROM docs LEFT JOIN hits USING (doc) LEFT JOIN quoted USING (doc)
