-- How the deal behind each alert ended, and the lowest price after it.
-- uses: jobs/watchlist_exact_alerts, operators/observations, operators/snapshots
WITH deals AS (
    SELECT DISTINCT watchlist_id, stamp, product_id, prefix, o.sale_price AS alert_price
    FROM watchlist_exact_alerts
    JOIN watchlists USING (watchlist_id)
    JOIN observations o USING (prefix, stamp, product_id)
    WHERE o.sale_price > 0
), later AS (
    SELECT d.*, s.stamp AS later_stamp, coalesce(o.availability IN ('OutOfStock', 'out_of_stock'), false) AS sold_out,
           CASE WHEN o.sale_price > 0 AND NOT sold_out THEN o.sale_price END AS price,
           CASE WHEN s.stamp IS NULL THEN NULL WHEN o.pos IS NULL THEN 'gone' WHEN sold_out THEN 'sold_out'
                WHEN alert_price - price > 0.01 THEN 'cheaper'
                WHEN price - alert_price > 0.01 THEN 'dearer' END AS event
    FROM deals d
    LEFT JOIN snapshots s ON s.prefix = d.prefix AND s.stamp > d.stamp
    LEFT JOIN observations o ON o.prefix = s.prefix AND o.stamp = s.stamp AND o.product_id = d.product_id
), ended AS (
    SELECT *,
           min(later_stamp) FILTER (event IS NOT NULL) OVER (PARTITION BY watchlist_id, stamp, product_id) AS ended_at
    FROM later
)
SELECT watchlist_id, stamp, product_id, prefix, alert_price,
       coalesce(min(event) FILTER (later_stamp = ended_at), 'open') AS outcome, ended_at,
       count(later_stamp) FILTER (ended_at IS NULL OR later_stamp < ended_at) AS n_survived, min(price) AS later_low
FROM ended
GROUP BY watchlist_id, stamp, product_id, prefix, alert_price, ended_at
