-- Merchant changes between consecutive snapshots: inserts, deletes, update pre/post images.
WITH s AS (SELECT DISTINCT snapshot_version AS v, id, name, displayName, code, merchantLogoAssetId, status, website, contactName, contactEmail, locale, city, countryCode, lastModifiedBy, lastModifiedDate FROM merchant_snapshot),
     vt AS (SELECT snapshot_version AS v, max(snapshot_time) AS t FROM merchant_snapshot GROUP BY 1),
     first_version AS (SELECT min(v) AS v FROM vt),
     changes AS (
  SELECT n.id, n.name, n.displayName, n.code, n.merchantLogoAssetId, n.status, n.website, n.contactName, n.contactEmail, n.locale, n.city, n.countryCode, n.lastModifiedBy, n.lastModifiedDate, 'insert' AS _change_type, n.v AS ver FROM s n
  LEFT JOIN s o ON o.id = n.id AND o.v = n.v - 1
  WHERE o.id IS NULL OR n.v = (SELECT v FROM first_version)
  UNION ALL
  SELECT o.id, o.name, o.displayName, o.code, o.merchantLogoAssetId, o.status, o.website, o.contactName, o.contactEmail, o.locale, o.city, o.countryCode, o.lastModifiedBy, o.lastModifiedDate, 'delete', o.v + 1 FROM s o JOIN vt ON vt.v = o.v + 1
  LEFT JOIN s n ON n.id = o.id AND n.v = o.v + 1 WHERE n.id IS NULL
  UNION ALL
  SELECT o.id, o.name, o.displayName, o.code, o.merchantLogoAssetId, o.status, o.website, o.contactName, o.contactEmail, o.locale, o.city, o.countryCode, o.lastModifiedBy, o.lastModifiedDate, 'update_preimage', n.v FROM s n JOIN s o ON o.id = n.id AND o.v = n.v - 1 WHERE n.name IS DISTINCT FROM o.name OR n.displayName IS DISTINCT FROM o.displayName OR n.code IS DISTINCT FROM o.code OR n.merchantLogoAssetId IS DISTINCT FROM o.merchantLogoAssetId OR n.status IS DISTINCT FROM o.status OR n.website IS DISTINCT FROM o.website OR n.contactName IS DISTINCT FROM o.contactName OR n.contactEmail IS DISTINCT FROM o.contactEmail OR n.locale IS DISTINCT FROM o.locale OR n.city IS DISTINCT FROM o.city OR n.countryCode IS DISTINCT FROM o.countryCode OR n.lastModifiedBy IS DISTINCT FROM o.lastModifiedBy OR n.lastModifiedDate IS DISTINCT FROM o.lastModifiedDate
  UNION ALL
  SELECT n.id, n.name, n.displayName, n.code, n.merchantLogoAssetId, n.status, n.website, n.contactName, n.contactEmail, n.locale, n.city, n.countryCode, n.lastModifiedBy, n.lastModifiedDate, 'update_postimage', n.v FROM s n JOIN s o ON o.id = n.id AND o.v = n.v - 1 WHERE n.name IS DISTINCT FROM o.name OR n.displayName IS DISTINCT FROM o.displayName OR n.code IS DISTINCT FROM o.code OR n.merchantLogoAssetId IS DISTINCT FROM o.merchantLogoAssetId OR n.status IS DISTINCT FROM o.status OR n.website IS DISTINCT FROM o.website OR n.contactName IS DISTINCT FROM o.contactName OR n.contactEmail IS DISTINCT FROM o.contactEmail OR n.locale IS DISTINCT FROM o.locale OR n.city IS DISTINCT FROM o.city OR n.countryCode IS DISTINCT FROM o.countryCode OR n.lastModifiedBy IS DISTINCT FROM o.lastModifiedBy OR n.lastModifiedDate IS DISTINCT FROM o.lastModifiedDate)
SELECT id, name, displayName, code, merchantLogoAssetId, status, website, contactName, contactEmail, locale, city, countryCode, lastModifiedBy, lastModifiedDate, _change_type, ver::BIGINT AS _commit_version, vt.t AS _commit_timestamp
FROM changes JOIN vt ON vt.v = changes.ver
