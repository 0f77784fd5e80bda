WITH RECURSIVE asked AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY skill) AS advert_count
    FROM (SELECT job_id, unnest(skill_set) AS skill FROM {{current_adverts}})
), links AS MATERIALIZED (
    SELECT a.skill AS one, b.skill AS other
    FROM asked a JOIN asked b USING (job_id)
    GROUP BY a.skill, b.skill, a.advert_count, b.advert_count
    HAVING count(*) >= 3 AND 100 * count(*) >= 15 * (a.advert_count + b.advert_count - count(*))
), kin (skill, advert_count, relation) AS (
    SELECT skill, advert_count, skill FROM asked
    UNION
    SELECT skill, advert_count, other FROM kin JOIN links ON one = relation
)
SELECT skill, advert_count, min(relation) AS family, count(*) AS family_size FROM kin GROUP BY ALL
