"""End-to-end batch jobs.  Each takes (spark, data_dir, ...) and returns a DataFrame."""

from keyflow.plans import accounts, feed, keyed, payments, preferences, topics, words

__all__ = ["accounts", "feed", "keyed", "payments", "preferences", "topics", "words"]
