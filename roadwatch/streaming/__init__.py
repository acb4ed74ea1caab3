"""Incremental jobs on Structured Streaming.

Sources are file streams over the table folders (new files are new
data).  Every job keeps a checkpoint under the session's shared folder,
so a restart resumes where it stopped, and its outputs are exactly-once:
append-only results go to the file sink, whose commit log hides
uncommitted files; jobs that keep state in tables write one folder per
micro-batch through ``BatchLedger``, which skips a replayed batch.
"""
