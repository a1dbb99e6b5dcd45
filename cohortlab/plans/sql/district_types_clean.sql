SELECT DISTINCT CAST(floor(CAST(area_key AS BIGINT) / 1000) AS INTEGER) AS district_id, location_type, settlement_type
FROM district_types
WHERE regexp_full_match(area_key, '[0-9]+')
