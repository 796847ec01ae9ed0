-- Supplier counts and mean rating per unified city spelling.
SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS city_key,
       count(*) AS supplier_count,
       count(*) FILTER (WHERE is_active) AS active_count,
       avg(rating) AS avg_rating
FROM suppliers
GROUP BY 1
