SELECT city_id, name, state, geo_region, commercial_region FROM city
