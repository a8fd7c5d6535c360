SELECT "table", rows, rows = 0 AS empty FROM ({{table_census}})
