SELECT r.district_id, r.cases, r.treated, r.share
FROM district_case_rates AS r, district_rate_fences AS f
WHERE r.share > f.lower_fence
