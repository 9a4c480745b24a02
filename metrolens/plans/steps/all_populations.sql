SELECT std_geography_id AS geo_id, unnest(range(2010, 2021))::INT AS year, std_geography_name AS geo_name,
       unnest([tspop10_cy, tspop11_cy, tspop12_cy, tspop13_cy, tspop14_cy, tspop15_cy,
               tspop16_cy, tspop17_cy, tspop18_cy, tspop19_cy, totpop_cy]) AS population
FROM geo_attributes
