-- One row per return and numeric input of the model; without returns, one empty row per input.
SELECT * FROM master_values RIGHT JOIN feature_names USING (metric)
