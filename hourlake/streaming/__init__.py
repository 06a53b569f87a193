"""Structured Streaming counterparts of the batch jobs, for results that need lower latency than the daily run.

Events can arrive many days late and none may be dropped, so no job uses a watermark. State is stored
in RocksDB and checkpoints in the warehouse; a restarted job resumes from its checkpoint.
"""
