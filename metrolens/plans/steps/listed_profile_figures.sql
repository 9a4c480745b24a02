-- uses: profile_figures, listed_metros
SELECT * REPLACE (CASE WHEN geo_id = '102001' THEN '99999' ELSE geo_id END AS geo_id)
FROM profile_figures
WHERE geo_id = '102001' OR (geo_id <> '99999' AND geo_id IN (SELECT geo_id FROM listed_metros))
