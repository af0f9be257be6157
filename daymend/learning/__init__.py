"""Lightweight models, trained with Spark, that assess readings and devices better than fixed rules."""
