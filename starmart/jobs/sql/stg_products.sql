SELECT stockitemid, stockitemname, brand FROM new_items
