"""Structured Streaming: landed rows arrive in fetch order and revise per-load tables.

Late rows of a load can arrive after rows of later loads. Every stream here lands
its micro-batches idempotently (one folder per epoch, overwritten on replay),
recomputes the per-load batches of the loads the micro-batch touched, and keeps all
state in tables, so a restart from the checkpoint or a replayed epoch converges to
the same rows.
"""
