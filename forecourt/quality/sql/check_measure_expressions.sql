SELECT
    measure, form,
    count(*) FILTER (outcome) AS n_true,
    count(*) FILTER (NOT outcome) AS n_false,
    count(*) FILTER (outcome IS NULL) AS n_unknown,
    n_false = 0 AS passed
FROM (
    SELECT measure, 'declared' AS form, value >= 0 OR NULL AS outcome FROM measure_cells
    UNION ALL SELECT measure, 'intended', value >= 0 OR value IS NULL FROM measure_cells
)
GROUP BY measure, form
