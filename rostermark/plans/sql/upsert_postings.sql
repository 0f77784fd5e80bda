SELECT *, min(fetched_at) OVER (PARTITION BY job_id) AS first_fetched_at
FROM job_postings
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) = 1
