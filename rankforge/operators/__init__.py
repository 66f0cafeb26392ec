"""Operators: reshaping, ranks, frequencies, positions, profiles, text features and naive Bayes."""
