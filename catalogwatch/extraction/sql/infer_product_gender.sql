-- The gender of each stored row, and what it is based on.
-- uses: operators/distinct_rows
SELECT prefix, stamp, page_idx, pos, coalesce(own, forced, inferred) AS gender,
       CASE WHEN own IS NOT NULL THEN 'stored' WHEN forced IS NOT NULL THEN 'forced'
            WHEN inferred IS NOT NULL THEN 'inferred' ELSE 'none' END AS basis
FROM (
    SELECT prefix, stamp, page_idx, pos, nullif(gender, '') AS own, nullif(forced_gender, '') AS forced,
           lower(concat(enlace, ' ', r.category, ' ', name)) AS hints,
           CASE WHEN regexp_matches(hints, '/mujer|/woman| mujer ') THEN 'mujer'
                WHEN regexp_matches(hints, '/hombre|/man| hombre ') THEN 'hombre' END AS inferred
    FROM distinct_rows r LEFT JOIN listings USING (prefix)
)
