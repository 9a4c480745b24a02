-- uses: profile_figures
SELECT geo_id, population_growth,
       CASE WHEN population_growth = 0 THEN '0.0%' ELSE population_growth::VARCHAR || '%' END AS shown
FROM profile_figures
