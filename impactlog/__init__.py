"""Spark-native analytics for logs of pairwise collision events.

The package turns delivered raw log files into typed event tables and offers
composable DataFrame operators over them: busiest pairs, gaps between
consecutive events, sphere overlap, time histograms, per-particle statistics,
connected components, data-quality checks, CSV export and streaming ingest.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-in expressions, and its answer does not depend on partitioning.
"""
