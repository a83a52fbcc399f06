"""Streaming versions of the count and scoring jobs.

Sources are file streams over the tables' folders, so new files are picked
up as they land. Every query keeps its progress (offsets and aggregation
state) in a checkpoint under the shared folder: after a stop and a restart it
resumes where it left off, counting no row twice and losing none.
"""
