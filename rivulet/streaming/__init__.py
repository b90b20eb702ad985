"""Structured Streaming runners.

Every job reads its inputs with ``readStream``, keeps progress in a checkpoint
folder and writes each micro-batch with ``foreachBatch`` into a folder named by
the batch id, overwriting it - so a retried batch replaces its own output
instead of adding a second copy, and a restarted job resumes from the last
committed batch without loss or repeats.
"""
