"""Models trained on survey responses with Spark MLlib."""
