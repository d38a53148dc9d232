-- What the history holds per listing and month.
-- uses: operators/distinct_rows
SELECT prefix, strftime(stamp, '%Y-%m') AS snapshot_month, count(DISTINCT stamp) AS n_snapshots, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products, min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM distinct_rows
GROUP BY ALL
