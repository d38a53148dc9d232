-- The differences between successive raw snapshots that have products, by each product's first card.
WITH products AS (
    SELECT prefix, stamp, coalesce(nullif(pid, ''), nullif(url, '')) AS product_key,
           -- A sign is certainly the next number's if no other sign and no percent sign follows that number.
           regexp_replace(price_raw || '  ', '\$( ?[0-9][0-9.,]*)([^0-9.,$% ]| [^$%])', '¤\1\2', 'g') AS marked,
           [trim(amount, '$¤ .,')
            FOR amount IN regexp_extract_all(marked, '[$¤] ?[0-9][0-9.,]*|[0-9][0-9.,]* ?\$')] AS numbers,
           [translate(number, '.,', '')::DOUBLE
            / CASE WHEN regexp_full_match(number, '[1-9][0-9]{0,2}((,[0-9]{3})+|(\.[0-9]{3})+)') THEN 1
                   ELSE 10 ** length(regexp_extract(number, '[.,]([0-9]*)$', 1)) END
            FOR number IN numbers] AS amounts
    FROM raw_snapshot_rows
    WHERE product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prefix, stamp, product_key ORDER BY row_no) = 1
), sides AS (
    SELECT s.prefix, s.stamp, s.prev_stamp, product_key, list_min(amounts) AS sale_price,
           nullif(list_max(amounts), sale_price) AS list_price, p.stamp = s.stamp AS is_new
    FROM (SELECT prefix, stamp, lag(stamp) OVER (PARTITION BY prefix ORDER BY stamp) AS prev_stamp
          FROM products GROUP BY prefix, stamp) s
    JOIN products p ON p.prefix = s.prefix AND p.stamp IN (s.stamp, s.prev_stamp)
)
SELECT prefix, stamp, coalesce(o.prev_stamp, n.prev_stamp) AS prev_stamp,
       CASE WHEN o.is_new IS NULL THEN 'NEW' WHEN n.is_new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       product_key, o.list_price AS list_price_old, n.list_price AS list_price_new,
       o.sale_price AS sale_price_old, n.sale_price AS sale_price_new
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (prefix, stamp, product_key)
WHERE change_type != 'CHANGED'
   OR (o.sale_price IS NULL) != (n.sale_price IS NULL)
   OR abs(o.list_price - n.list_price) > 0.01
   OR abs(o.sale_price - n.sale_price) > 0.01
