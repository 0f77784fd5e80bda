WITH supply AS (
    SELECT soc_code, skill, all_staff, count(*) AS staff
    FROM (SELECT soc_code, count(*) OVER (PARTITION BY soc_code) AS all_staff, unnest(skill_set) AS skill
          FROM {{distinct_staff}} SEMI JOIN occupations USING (soc_code)
          WHERE len(skill_set) > 0)
    GROUP BY ALL
)
SELECT soc_code, skill, coalesce(adverts, 0) AS advert_count, coalesce(staff, 0) AS staff_count,
       advert_count / max(all_adverts) OVER (PARTITION BY soc_code) AS demand_ratio,
       staff_count / max(all_staff) OVER (PARTITION BY soc_code) AS supply_ratio
FROM {{skill_profiles}} FULL JOIN supply USING (soc_code, skill)
