SELECT fact, business_key, unmapped, unmapped > 0 AS failed FROM unmapped_ids
