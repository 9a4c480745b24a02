-- uses: listed_metros
WITH shares AS (
    SELECT std_geography_id AS geo_id,
           unnest(['Single Family (detached)', 'Single Family (attached)', 'Duplex', 'Triplex and Fourplex',
                   '5 to 9 Units', '10 to 19 Units', '20 to 49 Units', '50+ Units', 'Mobile Homes']) AS housing_type,
           unnest([CASE WHEN isfinite(x) THEN x END
                   FOR x IN [acsunt1det_p, acsunt1att_p, acsunt2_p, acsunt3_p, acsunt5_p,
                             acsunt10_p, acsunt20_p, acsunt50up_p, acsuntmob_p]]) AS share_pct
    FROM geo_attributes
)
SELECT metro.*, nation.share_pct AS national_share_pct
FROM shares metro
LEFT JOIN (FROM shares WHERE geo_id = '102001') nation USING (housing_type)
WHERE metro.geo_id IN (SELECT geo_id FROM listed_metros)
