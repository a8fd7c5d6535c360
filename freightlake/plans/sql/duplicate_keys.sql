SELECT 'party_code' AS "check", count(*) - (SELECT count(*) FROM (SELECT DISTINCT code FROM party)) AS excess FROM party
UNION ALL SELECT 'party_tax_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT tax_id FROM party)) FROM party
UNION ALL SELECT 'sku_owner_code', count(*) - (SELECT count(*) FROM (SELECT DISTINCT owner_id, sku_code FROM sku)) FROM sku
