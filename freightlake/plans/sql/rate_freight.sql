WITH {{_rated}}
SELECT order_id, chargeable_kg, gross, gross - net AS icms, net FROM rated
