"""Models built on `pyspark.ml`: product embeddings, category clustering and purchase prediction."""
