"""Reports kept up to date from arriving files with Structured Streaming.

Each stream reads new files of a line table with the declared line schema,
drops redelivered lines with streaming deduplication on (file, line_offset)
(state kept in the checkpoint, so restarts neither lose nor double-count), and
maintains its aggregate in the state store. Changed rows of every micro-batch
are written under ``batch_id=N`` of the result folder; rewriting a batch after a
failure replaces exactly that batch's folder. The current table is the newest
row of each key (:func:`logsmith.streaming.tables.current`).
"""
