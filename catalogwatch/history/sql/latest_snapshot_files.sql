-- Each listing's newest snapshot file by name and by modification time.
-- uses: history/named_snapshots
SELECT prefix, count(*) AS n_files,
       last(file_path ORDER BY file_name, file_path) AS latest_by_name,
       last(file_path ORDER BY modified_at, file_name, file_path) AS latest_by_mtime,
       latest_by_name = latest_by_mtime AS agree
FROM named_snapshots
GROUP BY prefix
