SELECT district_id, area_name,
       TRY_CAST(replace(beds, ',', '.') AS DOUBLE) AS beds,
       TRY_CAST(replace(mortality_female, ',', '.') AS DOUBLE) AS mortality_female,
       TRY_CAST(replace(care_dependency, ',', '.') AS DOUBLE) AS care_dependency,
       TRY_CAST(replace(mortality_male, ',', '.') AS DOUBLE) AS mortality_male
FROM indicators
