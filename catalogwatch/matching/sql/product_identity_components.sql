-- One identity for the ids of a site that shared skus or links connect.
WITH RECURSIVE traits AS (
    SELECT DISTINCT site, product_id,
           unnest(['id ' || product_id, 'sku ' || nullif(sku, ''),
                   'link ' || nullif(regexp_extract(enlace, '^[^?#]*'), '')]) AS trait
    FROM snapshot_rows JOIN listings USING (prefix)
    WHERE product_id IS NOT NULL
), links AS (
    SELECT DISTINCT site, a.product_id, b.product_id AS other FROM traits a JOIN traits b USING (site, trait)
), reach AS (
    FROM links
    UNION
    SELECT r.site, r.product_id, l.other FROM reach r JOIN links l ON l.site = r.site AND l.product_id = r.other
)
SELECT site, product_id, min(other) AS identity_id, count(*) AS n_ids FROM reach GROUP BY ALL
