SELECT problem, count(run_id) OVER (PARTITION BY problem) AS n_candidates, run_id, experiment, validation_score,
    params.max_depth
FROM problem_configs LEFT JOIN model_runs ON starts_with(experiment, problem) AND isfinite(validation_score)
QUALIFY row_number() OVER (PARTITION BY problem ORDER BY validation_score DESC, started_at DESC, run_id) = 1
