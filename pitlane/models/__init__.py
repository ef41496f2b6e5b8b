"""Regression learners and their importances, trained as Spark jobs."""
