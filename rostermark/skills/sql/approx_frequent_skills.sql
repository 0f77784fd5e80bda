WITH lists AS (
    SELECT region, list_distinct([trim(s, ' ') FOR s IN string_split(lower(skills_required), ';')
                                  IF trim(s, ' ') <> '']) AS skill_set
    FROM job_postings
)
SELECT region, skill, region_rows, count(*) AS estimated_count
FROM (SELECT region, count(*) OVER (PARTITION BY region) AS region_rows, unnest(skill_set) AS skill
      FROM lists WHERE len(skill_set) > 0)
GROUP BY region, skill, region_rows
HAVING 100 * count(*) >= region_rows
