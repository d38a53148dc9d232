-- Every readable browser tile as a product row, by its analytics payload first and what was shown second.
WITH tiles AS (
    SELECT DISTINCT *, CASE WHEN json_valid(analytics) THEN analytics::JSON END AS payload
    FROM browser_tiles
    WHERE NOT stale
), sources AS (
    SELECT *, (payload -> '$.product') AS p,
           [try_cast(stated AS DOUBLE) FOR stated IN [(p ->> '$.metric1'), (p ->> '$.price')]] AS stated_prices,
           [try_cast(regexp_replace(coalesce(nullif(x.content_attr, ''), x.caption), '[^0-9.]', '', 'g') AS DOUBLE)
            FOR x IN [[y FOR y IN prices IF y.kind = 'old'][1], [y FOR y IN prices IF y.kind = 'sales'][1]]]
               AS shown_prices
    FROM tiles
)
SELECT prefix, stamp, page_idx, pos,
       CASE WHEN analytics = '' OR json_type(payload) = 'OBJECT'
            THEN coalesce(nullif(data_pid, ''), nullif(p ->> '$.id', '')) END AS product_id,
       coalesce(nullif(p ->> '$.name', ''),
                nullif(regexp_replace(shown.name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS name,
       nullif(upper(replace(trim(regexp_replace(coalesce(nullif(p ->> '$.brand', ''), shown.brand),
                                                '[\s\v\x85\pZ]+', ' ', 'g')), 'ß', 'SS')), '') AS brand,
       coalesce(nullif(p ->> '$.category', ''), nullif(p ->> '$.departmentName', '')) AS category,
       nullif(p ->> '$.departmentName', '') AS department,
       nullif(regexp_replace(shown.promo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS promo,
       coalesce(nullif([x.href FOR x IN links IF x.kind = 'name'][1], ''),
                nullif([x.href FOR x IN links IF x.kind = 'image'][1], ''),
                nullif([x.href FOR x IN links IF x.kind = 'heading'][1], ''),
                [x.href FOR x IN links IF contains(x.href, '/p/')][1]) AS enlace,
       if(isfinite(stated_prices[1]), stated_prices[1], shown_prices[1]) AS list_price,
       if(isfinite(stated_prices[2]), stated_prices[2], shown_prices[2]) AS sale_price,
       CASE WHEN list_price > 0
            THEN printf('%.2f', (list_price - sale_price) / list_price * 100)::DOUBLE END AS discount_pct
FROM sources
