WITH adverts AS (
    SELECT a.* EXCLUDE (soc_code), o.soc_code AS own_code, nullif(lower(trim(title, ' ')), '') AS post_title
    FROM {{union_posting_sources}} a LEFT JOIN occupations o USING (soc_code)
), usual AS (
    SELECT post_title, own_code AS usual_code FROM adverts WHERE own_code IS NOT NULL GROUP BY post_title, own_code
    QUALIFY row_number() OVER (PARTITION BY post_title ORDER BY count(*) DESC, own_code) = 1
)
SELECT *
FROM {{build_soc_taxonomy}}
JOIN (SELECT coalesce(own_code, usual_code) AS soc_code, region, count(*) AS active_postings_count,
             round(avg(try_cast(round(salary_min) AS BIGINT)))::BIGINT AS avg_market_min_salary,
             round(avg(try_cast(round(salary_max) AS BIGINT)))::BIGINT AS avg_market_max_salary
      FROM adverts LEFT JOIN usual USING (post_title)
      WHERE region <> 'United Kingdom'
      GROUP BY ALL) USING (soc_code)
