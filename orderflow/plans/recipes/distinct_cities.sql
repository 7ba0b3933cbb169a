SELECT min(a.city) AS city, count(DISTINCT a.city) AS spellings, count(*) AS row_count
FROM addresses a
GROUP BY lower(rtrim(a.city, ' '))
