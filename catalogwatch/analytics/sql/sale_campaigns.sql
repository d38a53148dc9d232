-- Each site's longest series of weeks with unusually many price cuts.
-- uses: operators/site_observations
WITH comparisons AS (
    SELECT site, date_trunc('week', stamp)::DATE AS week,
           lag(sale_price) OVER (PARTITION BY prefix, product_id ORDER BY stamp) AS earlier,
           CASE WHEN earlier - sale_price > 0.01 THEN 1 - sale_price / earlier END AS cut
    FROM site_observations
    WHERE sale_price > 0
    QUALIFY earlier IS NOT NULL
), weeks AS (
    SELECT site, week, p, count(cut) > count(*) * p + 2 * sqrt(count(*) * p * (1 - p)) AS is_sale
    FROM comparisons JOIN (SELECT site, count(cut) / count(*) AS p FROM comparisons GROUP BY site) USING (site)
    GROUP BY site, week, p
), periods AS (
    SELECT *, count(*) FILTER (NOT is_sale) OVER (PARTITION BY site ORDER BY week) AS period FROM weeks
)
SELECT site, min(week) AS first_week, max(week) AS last_week, count(*) AS n_compared, count(cut) AS n_cuts,
       p AS usual_share, median(cut) AS median_cut
FROM periods JOIN comparisons USING (site, week)
WHERE is_sale
GROUP BY site, period, p
