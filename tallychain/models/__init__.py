"""Machine learning and statistical models, trained with Spark ML or plain aggregations."""
