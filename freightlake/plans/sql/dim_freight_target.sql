WITH {{_fact_freight}}
SELECT target_key, commercial_region, dest_type, target_per_kg FROM targets
