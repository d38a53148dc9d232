-- For every watched term, the products on display that mention it.
-- uses: operators/parse_watchlists, operators/displayed_rows
SELECT watchlist_id, match_key AS term, count(r.pos) AS n_matches,
       count(*) FILTER (discount_pct > 0) AS n_discounted, max(discount_pct) AS best_discount
FROM parse_watchlists
JOIN watchlists w USING (watchlist_id)
LEFT JOIN displayed_rows r
       ON r.prefix = w.prefix AND (contains(lower(brand), match_key) OR contains(lower(name), match_key))
WHERE match_rule = 'substring'
GROUP BY watchlist_id, match_key
