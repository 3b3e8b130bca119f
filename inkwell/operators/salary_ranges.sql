-- Lowest and highest advertised salary per job title (trimmed, title case, NULL a value),
-- with salaries NULL or negative read as 0 as clean_recruitment does.
WITH r AS (
    SELECT NULLIF(trim(JobTitle), '') AS t,
           greatest(coalesce(SalaryRangeMin, 0), 0) AS lo,
           greatest(coalesce(SalaryRangeMax, 0), 0) AS hi
    FROM requisitions
)
SELECT CASE WHEN t IS NULL THEN NULL ELSE array_to_string(list_transform(
           generate_series(1, length(t)),
           lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(t), i - 1, 1), '^\p{L}$')
                     THEN upper(substr(lower(t), i, 1))
                     ELSE substr(lower(t), i, 1) END), '') END AS JobTitle,
       count(*) AS requisitions, min(lo)::DOUBLE AS lowest, max(hi)::DOUBLE AS highest
FROM r GROUP BY 1
