SELECT *
FROM bcs_enriched
WHERE age_rounded > 18
  AND diagnosis_year BETWEEN 2020 AND 2022
  AND fu_days IS NOT NULL
  AND district_id IS NOT NULL
  AND ses_group IS NOT NULL
  AND stage IN ('IA', 'IB', 'IIA')
  AND state <> 5
