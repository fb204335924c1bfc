-- The merchant snapshots, unchanged.
SELECT * FROM merchant_snapshot
