-- The current price range of identically named products across sites.
-- uses: operators/displayed_rows
SELECT brand_label AS brand, name_label AS name, currency AS price_currency, count(*) AS n_sites,
       min(price) AS min_price, max(price) AS max_price, first(site ORDER BY price, site) AS cheapest_site,
       max(price) / min(price) AS spread
FROM (
    SELECT brand_label,
           upper(replace(trim(regexp_replace(name, '[\s\v\x85\pZ]+', ' ', 'g')), 'ß', 'SS')) AS name_label,
           coalesce(nullif(price_currency, ''), 'MXN') AS currency, site, min(sale_price) AS price
    FROM displayed_rows JOIN listings USING (prefix)
    WHERE sale_price > 0
    GROUP BY ALL
)
WHERE brand_label != '' AND name_label != ''
GROUP BY ALL
HAVING n_sites >= 2
