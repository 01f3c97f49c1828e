"""Jobs that train a model on historical matches, save it and score with the saved model."""
