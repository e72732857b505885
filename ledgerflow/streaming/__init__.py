"""Structured Streaming versions of the jobs.

Every stream records its progress (and aggregation state) in a checkpoint folder, and every
micro-batch output is idempotent: a micro-batch that is replayed after a failure writes a new
attempt folder that readers treat as the same batch, or finds its version already committed.
Restarting a stream from its checkpoint therefore neither loses nor doubles rows, and nothing
written earlier is deleted.
"""
