-- Where the snapshot files and the run log disagree.
-- uses: history/named_snapshots
SELECT prefix, file_stamp,
       CASE WHEN f.n_files IS NULL THEN 'missing'
            WHEN r.unreadable IS NULL THEN 'orphan'
            WHEN r.unreadable OR f.has_empty THEN 'unreadable'
            WHEN f.n_files > 1 THEN 'copied' END AS finding,
       coalesce(f.n_files, 0) AS n_files, coalesce(f.total_bytes, 0)::BIGINT AS total_bytes
FROM (SELECT prefix, file_stamp, count(*) AS n_files, sum(size_bytes) AS total_bytes,
             bool_or(size_bytes = 0) AS has_empty
      FROM named_snapshots GROUP BY ALL) f
FULL JOIN (SELECT prefix, strftime(stamp, '%Y%m%d_%H%M%S') AS file_stamp,
                  bool_or(run_state = 'unreadable') AS unreadable
           FROM crawl_runs WHERE run_state IN ('stored', 'unreadable') GROUP BY ALL) r USING (prefix, file_stamp)
WHERE finding IS NOT NULL
