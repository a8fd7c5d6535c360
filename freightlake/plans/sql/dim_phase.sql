SELECT * FROM (VALUES ('OPN', 1, 'opened', false), ('CHK', 2, 'checked', false), ('CRD', 3, 'credit hold', true),
    ('PLN', 4, 'planned', false), ('EXC', 5, 'exception', true), ('CNF', 6, 'confirmed', false),
    ('DSP', 7, 'dispatch dock', false), ('RTE', 8, 'en route', false), ('DLV', 9, 'delivered', false),
    ('CLS', 10, 'closed', false)) t(phase, rank, name, optional)
