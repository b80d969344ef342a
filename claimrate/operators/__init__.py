"""Operators: eligibility, split, vocabulary, forest, tuning and profiles."""
