-- Each site's ten deepest discounts on display and in stock.
-- uses: operators/displayed_rows
SELECT site, row_number() OVER (PARTITION BY site ORDER BY discount_pct DESC, sale_price, product_id)::INT AS deal_rank,
       prefix, product_id, name, brand, list_price, sale_price, discount_pct
FROM (
    SELECT r.*, site
    FROM displayed_rows r JOIN listings USING (prefix)
    WHERE product_id IS NOT NULL AND sale_price > 0 AND discount_pct > 0
      AND coalesce(availability, '') NOT IN ('OutOfStock', 'out_of_stock')
    QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY discount_pct DESC, prefix, page_idx, pos) = 1
)
QUALIFY deal_rank <= 10
