"""policyflow: turn a wide insurance feed into clean relational tables with Spark.

The feed is read as text, cleaned with Spark built-in expressions, split into
policy, insured, premium, agent, claim and payment tables, and loaded into
Parquet targets by full refresh, append, atomic append or insert-if-absent.
Quality reports, analytics, entity resolution and streaming loads run over the
same cleaned feed.
"""

__version__ = "0.1.0"
