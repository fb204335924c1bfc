-- Refined feed rows per client, repeats counted.
SELECT clientId, count(*) AS rows FROM refined_feed GROUP BY clientId
