SELECT *
FROM (
    SELECT subject_id, date, column_name, loaded FROM health_measures
    WHERE table_group IN ('walking_metrics', 'fitness_metrics', 'running_metrics')
) PIVOT (max(loaded) FOR column_name IN (
    'walking_steadiness_pct', 'walking_asymm_pct', 'walking_ds_pct', 'walking_step_len_cm',
    'walking_speed_kmhr', 'walking_avg_hr', 'avg_resting_hr', 'vo2max_mlmin_kg',
    'avg_1min_hr_recovery', 'avg_hr_variability', 'avg_oxg_saturation', 'avg_respiratory_pm',
    'avg_run_gct_ms', 'avg_run_pwr_w', 'run_stride_len_m', 'run_vert_osc_cm', 'avg_run_spd_kmh'))
