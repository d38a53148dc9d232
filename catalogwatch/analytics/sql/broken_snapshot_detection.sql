-- Whether each stored run came out empty, short or without a field, by its five predecessors.
-- uses: operators/distinct_rows
WITH runs AS (
    SELECT prefix, stamp, count(pos) AS n_rows, count(product_id) > count(pos) / 2 AS has_ids,
           count(brand) > count(pos) / 2 AS has_brands, count(sale_price) > count(pos) / 2 AS has_prices
    FROM crawl_runs LEFT JOIN distinct_rows USING (prefix, stamp)
    WHERE run_state = 'stored' AND prefix NOT IN (SELECT prefix FROM listings WHERE runner = 'raw')
    GROUP BY ALL
)
SELECT prefix, stamp, n_rows, median(n_rows) OVER baseline AS usual_rows,
       if(n_rows = 0, '', concat_ws(',',
           CASE WHEN NOT has_ids AND count_if(has_ids) OVER baseline > count(*) OVER baseline / 2
                THEN 'product_id' END,
           CASE WHEN NOT has_brands AND count_if(has_brands) OVER baseline > count(*) OVER baseline / 2
                THEN 'brand' END,
           CASE WHEN NOT has_prices AND count_if(has_prices) OVER baseline > count(*) OVER baseline / 2
                THEN 'sale_price' END)) AS lost_columns,
       CASE WHEN n_rows = 0 THEN 'empty' WHEN n_rows < usual_rows / 2 THEN 'short'
            WHEN lost_columns != '' THEN 'lost_column' ELSE 'ok' END AS verdict
FROM runs
WINDOW baseline AS (PARTITION BY prefix ORDER BY stamp ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
