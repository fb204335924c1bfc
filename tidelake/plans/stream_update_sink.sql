-- Refined feed rows per client and day, repeats counted.
SELECT clientId, transaction_date, count(*) AS rows FROM refined_feed GROUP BY clientId, transaction_date
