WITH adverts AS (SELECT job_id, soc_code, nullif(lower(trim(title, ' ')), '') AS post_title FROM {{current_adverts}}),
votes AS (
    SELECT post_title, soc_code AS voted_code, count(*) AS n
    FROM adverts SEMI JOIN occupations USING (soc_code)
    GROUP BY ALL
)
SELECT job_id, first(voted_code ORDER BY n DESC, voted_code) AS assigned_soc_code,
       coalesce(sum(n), 0)::BIGINT AS matching_adverts, coalesce(max(n), 0) AS supporting_adverts
FROM adverts ANTI JOIN occupations USING (soc_code) LEFT JOIN votes USING (post_title)
GROUP BY job_id
