"""Structured Streaming jobs over the interaction logs and page fetches.

Every job reads a folder of Parquet files as a stream with a declared schema,
drops rows that arrived more than ten minutes after they happened, removes
replayed copies, keeps its state in the checkpoint folder and writes through
an exactly-once sink, so a stopped job restarts where it left off.

Event-time rules that depend on order (swipes, band transitions) emit a row
only once every earlier event of the key is known: rows that pass the
lateness filter always lie at or after the watermark, so an event before the
watermark can no longer be preceded by a newcomer.  The newest events are
therefore held back until event time moves on; a source that stops should
end with a heartbeat row (a row later than all data that changes nothing,
such as a touch ``end`` or a row without a visitor) to release them.
"""
