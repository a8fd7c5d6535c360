SELECT * FROM (VALUES (1, 'up to 30 kg', 0.00, 30.00), (2, '30 to 100 kg', 30.00, 100.00),
    (3, '100 to 300 kg', 100.00, 300.00), (4, '300 to 1,000 kg', 300.00, 1000.00),
    (5, 'over 1,000 kg', 1000.00, NULL)) t(band_key, label, min_kg, max_kg)
