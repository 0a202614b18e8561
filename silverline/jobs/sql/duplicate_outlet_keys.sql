-- Outlet ids on more than one row.
SELECT outlet_id, count(*) AS row_count,
       count(DISTINCT (outlet_id, outlet_code, outlet_name, city, country_code, currency, opened_on, seats, is_active)) AS distinct_rows
FROM outlets GROUP BY outlet_id HAVING count(*) > 1
