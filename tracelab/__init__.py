"""tracelab: Spark jobs for cleaning and analysing session event logs.

The library turns a raw tablet-game log (one row per logged record, with packed
state snapshots and single-variable updates) into a clean action table, per-session
timelines and Spearman trend features, and groups sessions into playing strategies
with distributed k-means and k-medoids, validated by gap, silhouette and Hopkins
statistics.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

from tracelab.runtime import checkpoint_root, work_path

__all__ = ["checkpoint_root", "work_path"]
