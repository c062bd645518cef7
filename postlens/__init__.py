"""postlens: Spark-native analytics for feeds of JSON social-media posts.

Raw feed messages are parsed into typed posts (malformed ones are set aside),
filtered by author, term and language, and summarised as windowed language
counts, frequent words, words per post and many derived reports. Every
operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so the same analysis runs in batch or on Structured Streaming.
"""

__version__ = "0.1.0"
