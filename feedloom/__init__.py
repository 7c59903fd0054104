"""feedloom: turn a nested event feed into eight related tables with Spark.

The package reads activity events of a code-hosting service (nested JSON
documents or a Parquet table of them), builds the users, repositories,
labels, issues, issue_labels, comments, events and payloads tables with
deterministic survivors and dense label ids, checks the target's constraints
as Spark jobs, and loads the result into file, relational or document stores.

Subpackages:

- ``functions``: column expressions (parsing ids and instants, optional paths)
- ``operators``: survivor selection, surrogate keys, explode, lookups, counts
- ``sources``: feed readers, raw file ingestion, targets and sinks
- ``plans``: table builders, checks, loads, merges and reports
- ``streaming``: the same work as Structured Streaming queries
"""

__version__ = "0.1.0"
