"""Binary classification with `pyspark.ml`: features, training, evaluation and tuning."""
