"""Statistical and machine learning models of strength, survival, cost and style."""
