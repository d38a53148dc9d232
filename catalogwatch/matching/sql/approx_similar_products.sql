-- The pairs of products in different sites whose names share four fifths of their words.
WITH products AS (
    SELECT site, product_id, first(name ORDER BY stamp DESC, prefix, page_idx, pos) AS name
    FROM snapshot_rows JOIN listings USING (prefix)
    WHERE product_id IS NOT NULL AND name IS NOT NULL
    GROUP BY ALL
), words AS (
    SELECT site, product_id, len(words) AS n, unnest(words) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(name), '[^\s\v\x85\pZ]+')) AS words FROM products)
    WHERE len(words) >= 3
)
SELECT a.site AS site_a, a.product_id AS product_id_a, b.site AS site_b, b.product_id AS product_id_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM words a JOIN words b ON a.word = b.word AND a.site < b.site
GROUP BY a.site, a.product_id, b.site, b.product_id, a.n, b.n
HAVING jaccard >= 0.8
