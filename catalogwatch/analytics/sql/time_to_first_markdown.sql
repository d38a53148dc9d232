-- Per brand and age, the share of new products that are still at full price.
-- uses: operators/site_observations, operators/snapshots
WITH firsts AS (
    SELECT *, min(stamp) FILTER (discount_pct > 0) OVER product AS marked_down_at, max(stamp) OVER product AS last_seen
    FROM site_observations
    WINDOW product AS (PARTITION BY site, product_id)
    QUALIFY row_number() OVER (PARTITION BY site, product_id ORDER BY stamp, prefix) = 1
), newcomers AS (
    SELECT coalesce(brand_label, '') AS brand, marked_down_at IS NOT NULL AS marked_down,
           (date_diff('microsecond', stamp, coalesce(marked_down_at, last_seen)) // 86400000000)::INT AS age
    FROM firsts JOIN snapshots USING (prefix, stamp)
    WHERE seq > 1 AND NOT coalesce(discount_pct > 0, false)
), ages AS (
    SELECT brand, age_days, count(*) AS n_at_risk, count(*) FILTER (age = age_days AND marked_down) AS n_marked_down,
           count(*) FILTER (age = age_days AND NOT marked_down) AS n_censored
    FROM (SELECT DISTINCT brand, age AS age_days FROM newcomers) JOIN newcomers USING (brand)
    WHERE age >= age_days
    GROUP BY brand, age_days
)
SELECT *, product(1 - n_marked_down / n_at_risk) OVER (PARTITION BY brand ORDER BY age_days) AS share_full_price
FROM ages
