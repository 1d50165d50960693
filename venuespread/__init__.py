"""Cross-venue crypto quote analytics on Spark.

Landed venue feeds become one typed top-of-book quote table; the best venue of
each second and product is chosen by bid-ask spread, stored by date, and
reported as spread series, venue statistics and feed-health summaries.  Every
operator is a DataFrame-to-DataFrame function, shared by batch jobs and
Structured Streaming jobs.
"""

__all__ = ["config", "schemas"]
