"""Read-only data quality checks on stored records: declared constraints, audits and profiling."""
