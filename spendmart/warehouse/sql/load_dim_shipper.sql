SELECT id AS shipper_id, row_number() OVER (ORDER BY id) AS shipper_key, company AS company_name,
    business_phone AS phone
FROM src_shippers
