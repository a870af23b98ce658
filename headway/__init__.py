"""Public-transit delay analytics on Apache Spark."""
