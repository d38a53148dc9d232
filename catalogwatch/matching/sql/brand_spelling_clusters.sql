-- The most frequent spelling of each cluster of brand spellings that are one typing mistake apart.
-- uses: operators/distinct_rows
WITH RECURSIVE spellings AS (
    SELECT brand_label AS spelling, count(*) AS n_rows FROM distinct_rows WHERE brand_label != '' GROUP BY ALL
), deletions AS (
    SELECT spelling, nth, spelling[:nth - 1] || spelling[nth + 1:] AS rest
    FROM (SELECT spelling, unnest(generate_series(1, length(spelling))) AS nth FROM spellings)
    WHERE length(spelling) >= 8
), links AS (
    SELECT a.spelling, b.spelling AS other FROM deletions a JOIN deletions b USING (nth, rest)
    UNION SELECT spelling, rest FROM deletions WHERE rest IN (SELECT spelling FROM deletions)
    UNION SELECT rest, spelling FROM deletions WHERE rest IN (SELECT spelling FROM deletions)
), reach AS (
    SELECT spelling, spelling AS other FROM spellings
    UNION
    SELECT r.spelling, l.other FROM reach r JOIN links l ON l.spelling = r.other
)
SELECT own.spelling, own.n_rows, first(other ORDER BY mate.n_rows DESC, other) AS canonical, count(*) AS n_spellings
FROM reach JOIN spellings own USING (spelling) JOIN spellings mate ON mate.spelling = other
GROUP BY ALL
