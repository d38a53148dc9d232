-- The differences between each listing's newest snapshot and the one before it.
-- uses: operators/diff_offset_snapshots, operators/snapshots
FROM diff_offset_snapshots SEMI JOIN (FROM snapshots WHERE next_stamp IS NULL) USING (prefix, stamp)
