-- uses: listed_metros, geo_lookup
SELECT geo_id FROM listed_metros EXCEPT SELECT geo_id FROM geo_lookup
