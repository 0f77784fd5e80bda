-- Per catalogued occupation and skill: its adverts, and the occupation's adverts with any skill.
SELECT soc_code, skill, all_adverts, count(*) AS adverts
FROM (SELECT soc_code, count(*) OVER (PARTITION BY soc_code) AS all_adverts, unnest(skill_set) AS skill
      FROM {{current_adverts}} SEMI JOIN occupations USING (soc_code)
      WHERE len(skill_set) > 0)
GROUP BY ALL
