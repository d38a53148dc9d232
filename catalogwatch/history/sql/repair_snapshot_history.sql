-- Every distinct row with lost ids, names and brands restored and wrong discounts recomputed.
WITH scoped AS (
    SELECT DISTINCT r.*, coalesce('s' || site, 'p' || prefix) AS scope,
           nullif(regexp_extract(enlace, '^[^?#]*'), '') AS link
    FROM snapshot_rows r LEFT JOIN listings USING (prefix)
), links AS (
    SELECT scope, link, min(product_id) AS only_id
    FROM scoped WHERE product_id != '' GROUP BY ALL HAVING count(DISTINCT product_id) = 1
), identified AS (
    SELECT *, coalesce(nullif(product_id, ''), only_id) AS id FROM scoped LEFT JOIN links USING (scope, link)
), donors AS (
    SELECT r.prefix, r.stamp, r.page_idx, r.pos,
           first(d.name ORDER BY d.stamp > r.stamp, abs(epoch_us(d.stamp) - epoch_us(r.stamp)), d.name)
               FILTER (d.name != '') AS known_name,
           first(d.brand ORDER BY d.stamp > r.stamp, abs(epoch_us(d.stamp) - epoch_us(r.stamp)), d.brand)
               FILTER (d.brand != '') AS known_brand
    FROM identified r JOIN identified d USING (scope, id)
    GROUP BY r.prefix, r.stamp, r.page_idx, r.pos
), mended AS (
    SELECT *, if(product_id != '', NULL, id) AS new_id, if(name != '', NULL, known_name) AS new_name,
           if(brand != '', NULL, known_brand) AS new_brand, (1 - sale_price / list_price) * 100 AS implied,
           CASE WHEN 0 < sale_price AND sale_price < list_price AND coalesce(abs(discount_pct - implied) > 0.011, true)
                THEN printf('%.2f', implied)::DOUBLE END AS new_discount
    FROM identified LEFT JOIN donors USING (prefix, stamp, page_idx, pos)
)
SELECT prefix, stamp, page_idx, pos, coalesce(new_id, product_id) AS product_id, coalesce(new_name, name) AS name,
       coalesce(new_brand, brand) AS brand, list_price, sale_price,
       coalesce(new_discount, discount_pct) AS discount_pct, enlace,
       concat_ws(',', if(new_id IS NULL, NULL, 'product_id'), if(new_name IS NULL, NULL, 'name'),
                 if(new_brand IS NULL, NULL, 'brand'), if(new_discount IS NULL, NULL, 'discount_pct')) AS repairs
FROM mended
