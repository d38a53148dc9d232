-- The distinct start URLs of each crawl request, in the order asked for.
WITH lists AS (
    SELECT request_id, site, 1 AS rank, 'file' AS origin, string_split_regex(urls_file, '[\r\n]') AS pieces
    FROM crawl_requests
    UNION ALL SELECT request_id, site, 2, 'inline', string_split_regex(urls, '[\r\n]') FROM crawl_requests
    UNION ALL SELECT request_id, site, 3, 'preset', string_split(presets, ',') FROM crawl_requests
    UNION ALL SELECT request_id, site, 4, 'search', string_split_regex(search_terms, '[\n,;]') FROM crawl_requests
), pieces AS (
    SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS nth,
           regexp_replace(unnest(pieces), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS piece
    FROM lists
), urls AS (
    SELECT *, CASE origin
        WHEN 'preset' THEN (SELECT arg_min(base_url, prefix) FROM listings l
                            WHERE l.site = pieces.site AND l.category = lower(piece))
        WHEN 'search' THEN 'https://' || site || '/buscar?q=' || replace(url_encode(piece), '%20', '+')
        ELSE if(starts_with(piece, '#'), NULL, piece) END AS url
    FROM pieces
    WHERE piece != ''
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min((rank, nth)))::INT AS url_no,
       url, arg_min(origin, rank) AS origin
FROM urls
WHERE url IS NOT NULL
GROUP BY request_id, url
