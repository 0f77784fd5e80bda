SELECT skill, count(*) AS advert_count, avg(relative_pay) AS pay_ratio
FROM (SELECT pay / avg(pay) OVER (PARTITION BY soc_code, region) AS relative_pay, unnest(skill_set) AS skill
      FROM {{current_adverts}}
      WHERE pay IS NOT NULL AND soc_code IS NOT NULL AND region IS NOT NULL)
GROUP BY skill
