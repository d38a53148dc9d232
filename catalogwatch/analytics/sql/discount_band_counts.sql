-- Each snapshot's rows per discount band.
-- uses: operators/distinct_rows
SELECT prefix, stamp, count(*) AS n_rows,
       count(*) FILTER (discount_pct >= 70) AS n_70,
       count(*) FILTER (discount_pct >= 60 AND discount_pct < 70) AS n_60,
       count(*) FILTER (discount_pct >= 50 AND discount_pct < 60) AS n_50,
       count(*) FILTER (discount_pct >= 30 AND discount_pct < 50) AS n_30,
       count(*) FILTER (discount_pct < 30 OR discount_pct IS NULL) AS n_unbanded,
       count(*) FILTER (discount_pct >= 51) AS n_big
FROM distinct_rows
GROUP BY ALL
