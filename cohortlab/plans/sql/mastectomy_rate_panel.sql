SELECT district_id, diagnosis_year,
       count(*) AS tumours,
       sum(mast)::BIGINT AS mastectomies,
       round_even(1000.0 * sum(mast) / count(*), 0) / 10 AS rate
FROM mastectomy_denominator
WHERE district_id IS NOT NULL
GROUP BY district_id, diagnosis_year
