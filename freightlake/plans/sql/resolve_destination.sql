WITH places AS (
  SELECT city_id, strip_accents(lower(trim(regexp_replace(name, '\s+', ' ', 'g')))) AS name,
         strip_accents(lower(trim(regexp_replace(state, '\s+', ' ', 'g')))) AS state
  FROM city),
typed AS (
  SELECT order_id, dest_city_id, nullif(strip_accents(lower(trim(regexp_replace(city, '\s+', ' ', 'g')))), '') AS name,
         nullif(strip_accents(lower(trim(regexp_replace(state, '\s+', ' ', 'g')))), '') AS state
  FROM order_head),
found AS (
  SELECT t.*, dest_city_id IN (SELECT city_id FROM city) AS given,
         (SELECT CASE WHEN count(*) = 1 THEN min(city_id) END FROM places p
          WHERE p.name = t.name AND (t.state IS NULL OR p.state = t.state)) AS named
  FROM typed t)
SELECT order_id, dest_city_id, CASE WHEN given THEN dest_city_id ELSE named END AS resolved_city_id,
       CASE WHEN given THEN 'GIVEN' WHEN named IS NOT NULL THEN 'TYPED' ELSE 'UNRESOLVED' END AS source,
       coalesce(given AND named <> dest_city_id, false) AS conflict
FROM found
