-- The stored rows that fail a check, with the reasons.
-- uses: operators/distinct_rows
WITH keyed AS (
    SELECT *, coalesce(nullif(product_id, ''), nullif(enlace, '')) AS product_key,
           row_number() OVER (PARTITION BY prefix, stamp, product_key ORDER BY page_idx, pos) AS nth
    FROM distinct_rows
)
SELECT prefix, stamp, page_idx, pos, product_id,
       concat_ws(',',
           CASE WHEN product_key IS NULL THEN 'no_key' WHEN nth > 1 THEN 'repeated_key' END,
           CASE WHEN coalesce(list_price, sale_price) IS NULL THEN 'no_price' END,
           CASE WHEN least(list_price, sale_price) <= 0 THEN 'bad_price' END,
           CASE WHEN sale_price - list_price > 0.01 THEN 'sale_above_list' END,
           CASE WHEN sale_price > 0 AND sale_price < list_price
                 AND coalesce(abs(discount_pct - (1 - sale_price / list_price) * 100) > 0.011, true)
                THEN 'discount_mismatch' END
       ) AS reasons
FROM keyed
WHERE reasons != ''
