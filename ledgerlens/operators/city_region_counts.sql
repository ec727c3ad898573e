-- Customers per stored (city, region) pair.
SELECT city, region, count(*) AS customer_count
FROM bank_customers GROUP BY city, region ORDER BY region NULLS FIRST, city NULLS FIRST
