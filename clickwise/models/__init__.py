"""Click models: saved-model scoring, training with pyspark.ml, model tables."""
