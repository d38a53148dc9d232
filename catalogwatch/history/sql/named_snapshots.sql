-- The snapshot files, with the parts of their names.
SELECT *, string_split(file_path, '/')[-1] AS file_name,
       file_name[:-34] AS prefix, file_name[-23:-9] AS file_stamp
FROM snapshot_files
WHERE regexp_full_match(file_name, '(?s).+_snapshot_[0-9]{8}_[0-9]{6}\.parquet')
