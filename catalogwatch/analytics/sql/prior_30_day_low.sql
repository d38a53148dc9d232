-- Every advertised discount beside the site's lowest price of the 30 days before.
-- uses: operators/site_observations
SELECT o.prefix, o.stamp, o.product_id, o.sale_price, o.discount_pct, min(e.sale_price) AS prior_low,
       o.sale_price / prior_low AS price_ratio, coalesce(prior_low - o.sale_price > 0.01, false) AS is_new_low
FROM site_observations o
LEFT JOIN site_observations e
       ON e.site = o.site AND e.product_id = o.product_id AND e.sale_price > 0
      AND e.stamp >= o.stamp - INTERVAL 30 DAYS AND e.stamp < o.stamp
WHERE o.sale_price > 0 AND o.discount_pct > 0
GROUP BY o.prefix, o.stamp, o.product_id, o.sale_price, o.discount_pct
