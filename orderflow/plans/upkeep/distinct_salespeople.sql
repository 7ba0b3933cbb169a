SELECT min(c.sales_person) AS sales_person,
       count(DISTINCT c.sales_person) AS spellings,
       count(*) AS customers
FROM customer_profiles c
WHERE c.sales_person IS NOT NULL
GROUP BY lower(rtrim(c.sales_person, ' '))
