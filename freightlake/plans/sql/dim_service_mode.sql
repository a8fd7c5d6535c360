WITH m AS (SELECT DISTINCT mode FROM order_head WHERE mode IS NOT NULL),
d(mode, description) AS (VALUES
    ('PICKUP', 'collected by the customer at the warehouse'), ('ROAD_LTL', 'road, shared load'),
    ('ROAD_FTL', 'road, full truckload'), ('AIR', 'air freight'), ('DEDICATED', 'dedicated vehicle'),
    ('REDISPATCH', 'handed over to a partner carrier'), ('LOCAL', 'local delivery'),
    ('BASE_TRANSFER', 'transfer to a partner base'), ('RETURN', 'return to origin'))
SELECT CAST(row_number() OVER (ORDER BY m.mode) AS INTEGER) AS mode_key, m.mode, d.description
FROM m LEFT JOIN d ON d.mode = m.mode
