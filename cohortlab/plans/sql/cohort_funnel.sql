SELECT 'eligible' AS step, (SELECT count(*) FROM eligible_clinical) AS count
UNION ALL SELECT 'seq_bet', (SELECT count(*) FROM treatment_sequence WHERE sequence = 'bet')
UNION ALL SELECT 'seq_bet+mast', (SELECT count(*) FROM treatment_sequence WHERE sequence = 'bet+mast')
UNION ALL SELECT 'seq_mast', (SELECT count(*) FROM treatment_sequence WHERE sequence = 'mast')
UNION ALL SELECT 'seq_mast+bet', (SELECT count(*) FROM treatment_sequence WHERE sequence = 'mast+bet')
UNION ALL SELECT 'seq_tie', (SELECT count(*) FROM treatment_sequence WHERE sequence IS NULL)
UNION ALL SELECT 'bcs_cohort', (SELECT count(*) FROM bcs_full)
UNION ALL SELECT 'treated_in_year', (SELECT count(*) FROM first_radiotherapy WHERE rt = 1)
UNION ALL SELECT 'after_exclusions', (SELECT count(*) FROM exclusions_full)
UNION ALL SELECT 'districts_30', (SELECT count(*) FROM district_case_rates)
UNION ALL SELECT 'districts_kept', (SELECT count(*) FROM trimmed_districts)
UNION ALL SELECT 'final_cohort', (SELECT count(*) FROM analytic_cohort)
UNION ALL SELECT 'final_treated', (SELECT count(*) FROM analytic_cohort WHERE rt = 1)
