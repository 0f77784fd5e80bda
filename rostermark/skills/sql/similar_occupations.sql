WITH units AS (
    SELECT soc_code, skill, adverts / sqrt(sum(adverts * adverts) OVER (PARTITION BY soc_code)) AS part
    FROM {{skill_profiles}}
), cosines AS (
    SELECT a.soc_code, b.soc_code AS similar_soc_code, least(sum(a.part * b.part), 1) AS similarity
    FROM units a JOIN units b USING (skill)
    WHERE a.soc_code <> b.soc_code
    GROUP BY ALL
)
SELECT soc_code,
       row_number() OVER (PARTITION BY soc_code ORDER BY round(similarity, 9) DESC, similar_soc_code)::INTEGER AS rank,
       similar_soc_code, similarity
FROM cosines
QUALIFY rank <= 5
