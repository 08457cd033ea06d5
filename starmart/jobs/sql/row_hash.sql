SELECT stockitemid, extracted_at,
       md5(coalesce(stockitemname, '') || '|' || coalesce(brand, '')) AS row_hash
FROM all_items
