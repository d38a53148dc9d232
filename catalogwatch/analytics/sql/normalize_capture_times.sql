-- The span of each snapshot's readable capture times in UTC.
-- uses: operators/distinct_rows
WITH clocks AS (
    SELECT prefix, stamp, try_strptime(replace(captured_at[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS wall_clock,
           if(captured_at[20] = 'Z', 0, try_cast(captured_at[21:22] AS INT) * 60 + try_cast(captured_at[-2:] AS INT))
               AS offset_minutes,
           CASE WHEN offset_minutes <= 18 * 60 AND regexp_full_match(captured_at,
                    '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)| \d\d:\d\d:\d\d[+-]\d\d[0-5]\d)')
                THEN wall_clock - to_minutes(if(captured_at[20] = '-', -1, 1) * offset_minutes) END AS utc
    FROM distinct_rows
)
SELECT prefix, stamp, count(*) AS n_rows, count(*) - count(utc) AS n_unreadable,
       min(utc) AS first_utc, max(utc) AS last_utc,
       strftime(min(utc), '%Y%m%d_%H%M%S') AS file_stamp, strftime(min(utc), '%Y-%m') AS capture_month
FROM clocks
GROUP BY prefix, stamp
