WITH RECURSIVE holders AS MATERIALIZED (
    SELECT skill, list(job_id) AS adverts
    FROM (SELECT job_id, unnest(skill_set) AS skill FROM {{current_adverts}})
    GROUP BY skill
), asked AS MATERIALIZED (
    SELECT skill, unnest(adverts) AS job_id FROM holders
), threshold AS MATERIALIZED (
    SELECT greatest(5, count(DISTINCT job_id) / 1000) FROM asked
), grown (skills, adverts) AS (
    SELECT [skill], adverts FROM holders
    UNION ALL
    SELECT list_append(skills, skill), list(job_id)
    FROM (SELECT skills, unnest(adverts) AS job_id FROM grown) JOIN asked USING (job_id)
    WHERE skill > skills[-1]
    GROUP BY skills, skill
    HAVING count(*) >= (FROM threshold)
)
SELECT array_to_string(skills, ';') AS bundle, len(skills)::INTEGER AS bundle_size, len(adverts) AS advert_count
FROM grown
WHERE len(skills) > 1
