-- The accepted permit lines with their canonical id, their month and their reported units in total.
-- uses: parsed_permit_lines
SELECT p.*, coalesce(c.new_id, p.area_code) AS geo_id,
       CASE WHEN regexp_full_match(survey_date[5:], '0[1-9]|1[0-2]')
            THEN make_date(year, survey_date[5:]::INT, 1) END AS month,
       coalesce(list_sum(reported), 0)::BIGINT AS units
FROM parsed_permit_lines p
LEFT JOIN geo_crosswalk c ON c.feed = 'permits' AND c.old_id = p.area_code
WHERE status = 'ok'
