SELECT saleskey, invoiceid, invoicedate, customer, category, city, country, salesterritory,
       product, brand, salesperson, quantity, extendedprice, lineprofit
FROM sales_star
WHERE year BETWEEN 2022 AND 2023
  AND category IN ('Corner Shop', 'Cash | Carry')
  AND salesterritory IN ('Amber Coast', 'Lake Belt', 'High Moors')
