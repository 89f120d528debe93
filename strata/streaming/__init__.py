"""Structured Streaming jobs.

What a job must remember (posts already passed on, lines that wait for their order) is in
Spark's state store, so a batch costs what arrives with it, however long the history is.
Each micro-batch writes its output into a new folder and commits it with a record in the
sink's commit log; readers see the latest commit of each batch. A batch replayed after a
stop commits a fresh folder that replaces the earlier attempt for readers, so a restart
neither loses nor repeats rows and no file is ever deleted.
"""
