"""Spark jobs for the bulk intake of savings-account applications.

The package decodes JSON applications from request logs, cleans and validates
them against the application contract, settles each outgoing call against the
reply log, runs bulk account and claimant lookups as joins, and reports call
metrics and alerts.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, joins and aggregates, so the plans run in
the JVM with whole-stage code generation and scale with the cluster.
"""

from intakeflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
