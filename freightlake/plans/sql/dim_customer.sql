SELECT party_id AS customer_id, code, legal_name, trade_name, size_class, segment, scheduled_delivery,
       contract_otif, contract_start, cancelled_on, active
FROM party WHERE party_type = 'CUSTOMER'
