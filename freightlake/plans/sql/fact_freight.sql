WITH {{_fact_freight}}
SELECT * FROM ff
