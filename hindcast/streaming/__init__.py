"""Structured Streaming versions of the loads and of the maintained relations.

Every query keeps its progress (and any aggregation state) in a checkpoint
folder, so a stopped or failed run resumes where it left off.  Results go to
*versioned tables*: each micro-batch writes its changed rows into its own
``_batch=<id>`` partition (replacing that partition if the batch is run
again after a failure), and readers keep the newest version of every key.
That makes every sink exactly-once without a transactional table format.
"""
