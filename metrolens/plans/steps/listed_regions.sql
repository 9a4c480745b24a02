-- uses: mapped_regions, listed_metros
SELECT * FROM mapped_regions JOIN listed_metros USING (geo_id)
