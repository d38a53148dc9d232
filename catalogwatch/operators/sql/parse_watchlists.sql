-- The distinct terms of each watchlist under the three matching rules.
WITH lists AS (
    SELECT watchlist_id, 'substring' AS match_rule, string_split_regex(terms, '[,;]') AS pieces FROM watchlists
    UNION ALL SELECT watchlist_id, 'exact', string_split_regex(terms, '[\n,;]') FROM watchlists
    UNION ALL SELECT watchlist_id, 'casefold', string_split_regex(terms, '[\r\n]') FROM watchlists
), pieces AS (
    SELECT watchlist_id, match_rule, generate_subscripts(pieces, 1) AS nth,
           regexp_replace(unnest(pieces), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS piece
    FROM lists
)
SELECT watchlist_id, match_rule,
       CASE match_rule
           WHEN 'substring' THEN lower(piece)
           WHEN 'exact' THEN upper(replace(regexp_replace(piece, '[\s\v\x85\pZ]+', ' ', 'g'), 'ß', 'SS'))
           ELSE lower(upper(replace(piece, 'ß', 'SS')))
       END AS match_key,
       arg_min(piece, nth) AS term,
       row_number() OVER (PARTITION BY watchlist_id, match_rule ORDER BY min(nth))::INT AS term_no
FROM pieces
WHERE piece != ''
GROUP BY watchlist_id, match_rule, match_key
