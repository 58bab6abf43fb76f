WITH {{air}}
SELECT id, component, day, mean_value, n_values, n_qc FROM daily
