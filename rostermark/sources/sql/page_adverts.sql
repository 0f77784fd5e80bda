-- The adverts on readable API pages, with defaults for missing fields.
WITH readable AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM posting_pages
), listed AS (
    SELECT page_id, search_term, fetched_at, unnest(results) AS advert, generate_subscripts(results, 1) - 1 AS place
    FROM readable
)
SELECT page_id,
       place::INTEGER AS position,
       coalesce(advert ->> 'id', '') AS job_id,
       coalesce(advert ->> 'title', '') AS title,
       coalesce(advert ->> 'description', '') AS description,
       coalesce(nullif(left(advert ->> 'created', 10), ''), (fetched_at AT TIME ZONE 'UTC')::DATE::VARCHAR) AS created,
       coalesce(advert ->> '$.company.display_name', 'Confidential') AS company,
       coalesce(advert ->> '$.location.area[0]', 'United Kingdom') AS region,
       CASE WHEN json_type(advert, 'salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (advert ->> 'salary_min')::DOUBLE END AS salary_min,
       CASE WHEN json_type(advert, 'salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (advert ->> 'salary_max')::DOUBLE END AS salary_max,
       'job_api' AS source,
       search_term,
       fetched_at
FROM listed
WHERE json_type(advert) = 'OBJECT'
