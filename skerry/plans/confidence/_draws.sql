SELECT DISTINCT * FROM sampler_draws WHERE value IS NOT NULL
