-- Each site's products with their latest and their lowest price.
SELECT site, product_id, stamp, prefix, sale_price, discount_pct,
       first(sale_price) OVER cheapest AS lowest_price, first(stamp) OVER cheapest AS lowest_at
FROM snapshot_rows JOIN listings USING (prefix)
WHERE product_id IS NOT NULL AND sale_price > 0
WINDOW cheapest AS (PARTITION BY site, product_id ORDER BY sale_price, stamp)
QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY stamp DESC, prefix, page_idx, pos) = 1
