SELECT district_id, diagnosis_year, age_group, stage, histology, grade, nodes, ses_group, centre, east, region,
       count(*) AS n, coalesce(sum(rt), 0)::BIGINT AS treated,
       max(mastectomy_rate) AS mastectomy_rate, max(mortality_female) AS mortality_female
FROM analytic_cohort
GROUP BY district_id, diagnosis_year, age_group, stage, histology, grade, nodes, ses_group, centre, east, region
