"""Structured Streaming jobs over landing folders.

Each job reads a landing folder as a file stream under a declared schema,
keeps a checkpoint in the shared folder, and writes exactly once: either to a
file sink (its commit log makes replays idempotent) or, with ``foreachBatch``,
to one output folder per batch id that a replayed batch overwrites.
"""
