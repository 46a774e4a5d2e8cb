-- Leaves out `release_id`: new ids are free.
SELECT artist_name, release_name, release_date, release_type, stored_id, count(*) AS new_sales
FROM {accepted_sales}
GROUP BY ALL
