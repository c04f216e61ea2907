"""Streaming jobs that incrementally update tables from files that may arrive late or out of order.

Late rows must never be dropped, so no stream uses a watermark. Spark's state store is used where the state
is the result itself: one entry per game or goalie. Row-level state, which would grow without bound and can't
be split for a hot key, is kept in partitioned tables instead. Every sink is idempotent, so replaying a
micro-batch after a restart has no effect.
"""
