-- What was known about each site's catalogue at the start of every week.
WITH mondays AS (
    SELECT unnest(generate_series(date_trunc('week', min(loaded_at)), max(loaded_at), INTERVAL 7 DAYS)) AS monday
    FROM snapshot_rows
), in_force AS (
    SELECT monday, prefix, max(stamp) AS stamp
    FROM (SELECT prefix, stamp, max(loaded_at) AS loaded_at FROM snapshot_rows GROUP BY ALL)
    JOIN mondays ON stamp <= monday AND loaded_at <= monday
    GROUP BY ALL
)
SELECT site, monday::DATE AS as_of, count(DISTINCT prefix) AS n_listings, min(stamp) AS oldest_stamp,
       count(DISTINCT product_id) AS n_products, count(DISTINCT product_id) FILTER (discount_pct >= 51) AS n_big
FROM in_force JOIN snapshot_rows USING (prefix, stamp) JOIN listings USING (prefix)
GROUP BY ALL
