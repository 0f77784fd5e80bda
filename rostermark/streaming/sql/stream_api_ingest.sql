SELECT job_id, title, created, company, region, salary_min, salary_max, fetched_at AS first_fetched_at,
       count(*) OVER advert AS sightings, count(DISTINCT search_term) OVER advert AS search_terms
FROM {{page_adverts}}
WHERE job_id <> ''
WINDOW advert AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) = 1
