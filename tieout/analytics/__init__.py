"""Analytical review: profiling, sampling, trend analysis and models that help auditors detect anomalies."""
