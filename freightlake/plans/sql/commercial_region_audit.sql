SELECT city_id, name, state, geo_region, commercial_region AS stored_region, derived AS derived_region
FROM (
    SELECT *, CASE WHEN state = 'SP' THEN CASE WHEN name = 'São Paulo' THEN 'SP_CAPITAL' ELSE 'SP_INTERIOR' END
                   WHEN geo_region = 'SE' THEN 'SOUTHEAST' WHEN geo_region = 'S' THEN 'SOUTH'
                   WHEN geo_region = 'NE' THEN 'NORTHEAST' WHEN geo_region IN ('N', 'CO') THEN 'NORTH_CENTER'
              END AS derived
    FROM city
)
WHERE commercial_region IS DISTINCT FROM derived
