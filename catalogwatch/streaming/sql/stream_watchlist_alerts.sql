-- Deep discounts on watched brands, once per subscriber, product and price.
-- uses: operators/parse_watchlists, operators/distinct_rows
SELECT watchlist_id, product_id, floor(sale_price * 100 + 0.5)::BIGINT AS price_cents,
       min(stamp) AS first_stamp, max(discount_pct) AS best_discount
FROM parse_watchlists JOIN watchlists USING (watchlist_id) JOIN distinct_rows USING (prefix)
WHERE match_rule = 'exact' AND brand_label = match_key AND discount_pct >= coalesce(threshold, 51)
  AND product_id IS NOT NULL AND sale_price IS NOT NULL
GROUP BY ALL
