SELECT *, gross_freight <= 0.05 AS token_freight FROM freight_invoice
