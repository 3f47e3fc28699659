"""cohortlens: Spark jobs that monitor participants of a digital care programme.

The library turns change logs of user, journey and session documents into a
curated layer without direct personal data, then computes screening scores,
severity bands, adherence, funnels, completion rates, data-quality checks,
guarded CSV exports and incremental refreshes. Every operator is a function
from DataFrames to a DataFrame built from native Spark expressions.
"""

__all__ = ["config", "session"]
