SELECT * EXCLUDE (is_training) FROM model_inputs
