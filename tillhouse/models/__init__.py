"""Machine learning counterparts of the rule-based analytics. Training and scoring both run on Spark."""
