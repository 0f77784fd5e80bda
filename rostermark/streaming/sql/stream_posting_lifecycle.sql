WITH fetches AS (
    SELECT *, lag(salary_max IGNORE NULLS) OVER (PARTITION BY job_id ORDER BY fetched_at) AS offer_before
    FROM (SELECT DISTINCT job_id, fetched_at, salary_max FROM job_postings)
)
SELECT job_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS fetch_count,
       arg_min(salary_max, fetched_at) AS first_offer, arg_max(salary_max, fetched_at) AS last_offer,
       count(*) FILTER (salary_max > offer_before) AS raises
FROM fetches
GROUP BY job_id
