-- The size, differences and watchlist hits of each pending jsonfirst run.
-- uses: extraction/extract_jsonfirst_tiles, operators/distinct_rows, operators/parse_watchlists
WITH runs AS (
    SELECT prefix, stamp, max_pages, lag(stamp) OVER (PARTITION BY prefix ORDER BY stamp) AS prev_stamp
    FROM crawl_runs JOIN listings USING (prefix)
    WHERE runner = 'jsonfirst' AND run_state IN ('stored', 'pending')
    QUALIFY run_state = 'pending'
), pages AS (
    SELECT DISTINCT prefix, stamp, page_idx FROM page_fetches JOIN runs USING (prefix, stamp) WHERE page_idx < max_pages
), firsts AS (
    SELECT *, coalesce(product_id, enlace) AS product_key
    FROM extract_jsonfirst_tiles JOIN pages USING (prefix, stamp, page_idx)
    WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prefix, stamp, product_key ORDER BY page_idx, pos) = 1
), built AS (
    FROM firsts f
    ANTI JOIN (FROM pages ANTI JOIN firsts USING (prefix, stamp, page_idx)) dry
           ON dry.prefix = f.prefix AND dry.stamp = f.stamp AND dry.page_idx < f.page_idx
), baselines AS (
    SELECT known.* REPLACE (runs.stamp AS stamp)
    FROM (FROM built
          UNION ALL BY NAME
          FROM distinct_rows SEMI JOIN (FROM crawl_runs WHERE run_state = 'stored') USING (prefix, stamp)) known
    JOIN runs ON runs.prefix = known.prefix AND runs.prev_stamp = known.stamp
), differences AS (
    SELECT coalesce(n.prefix, o.prefix) AS prefix, coalesce(n.stamp, o.stamp) AS stamp, n.brand, n.discount_pct,
           CASE WHEN o.pos IS NULL THEN 'new' WHEN n.pos IS NULL THEN 'removed' ELSE 'changed' END AS event
    FROM (FROM baselines SEMI JOIN built USING (prefix, stamp)) o
    FULL JOIN built n ON o.prefix = n.prefix AND o.stamp = n.stamp AND o.product_id IS NOT DISTINCT FROM n.product_id
    WHERE event != 'changed' OR coalesce(o.promo, '') != coalesce(n.promo, '')
       OR list_bool_or([(pair[1] IS NULL) != (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 0.000001
                        FOR pair IN [[o.list_price, n.list_price], [o.sale_price, n.sale_price],
                                     [o.discount_pct, n.discount_pct]]])
), events AS (
    SELECT prefix, stamp, 'row' AS event FROM built
    UNION ALL SELECT prefix, stamp, event FROM differences
    UNION ALL SELECT prefix, stamp, 'alert'
    FROM differences JOIN watchlists USING (prefix) JOIN parse_watchlists USING (watchlist_id)
    WHERE match_rule = 'exact' AND match_key = brand AND discount_pct >= coalesce(threshold, 51)
)
SELECT prefix, stamp, prev_stamp, count(*) FILTER (event = 'row') AS n_rows, count(*) FILTER (event = 'new') AS n_new,
       count(*) FILTER (event = 'changed') AS n_changed, count(*) FILTER (event = 'removed') AS n_removed,
       count(*) FILTER (event = 'alert') AS n_alerts
FROM runs LEFT JOIN events USING (prefix, stamp)
GROUP BY ALL
