SELECT * FROM (
    SELECT 'party' AS "table", count(*) AS rows, min(CAST(contract_start AS DATE)) AS first_date, max(CAST(contract_start AS DATE)) AS last_date FROM party
    UNION ALL SELECT 'city', count(*), NULL::DATE, NULL::DATE FROM city
    UNION ALL SELECT 'sku', count(*), NULL::DATE, NULL::DATE FROM sku
    UNION ALL SELECT 'order_head', count(*), min(CAST(requested_at AS DATE)), max(CAST(requested_at AS DATE)) FROM order_head
    UNION ALL SELECT 'order_line', count(*), NULL::DATE, NULL::DATE FROM order_line
    UNION ALL SELECT 'order_phase', count(*), min(CAST(entered_at AS DATE)), max(CAST(entered_at AS DATE)) FROM order_phase
    UNION ALL SELECT 'delivery', count(*), min(CAST(delivered_at AS DATE)), max(CAST(delivered_at AS DATE)) FROM delivery
    UNION ALL SELECT 'manifest_order', count(*), min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)) FROM manifest_order
    UNION ALL SELECT 'freight_invoice', count(*), min(invoice_date), max(invoice_date) FROM freight_invoice
    UNION ALL SELECT 'cost_entry', count(*), min(billing_month), max(billing_month) FROM cost_entry
    UNION ALL SELECT 'stock_move', count(*), min(CAST(moved_at AS DATE)), max(CAST(moved_at AS DATE)) FROM stock_move
    UNION ALL SELECT 'stock_snapshot', count(*), min(snapshot_date), max(snapshot_date) FROM stock_snapshot
) ORDER BY rows DESC, "table"
