"""Text classifiers on MLlib: splits, training, scoring, evaluation and explanations."""
