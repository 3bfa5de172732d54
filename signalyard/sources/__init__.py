"""Where data comes from: topics (Kafka or a file-backed landing folder),
saved JSON/Parquet datasets, the text archive, and the seeded generator."""
