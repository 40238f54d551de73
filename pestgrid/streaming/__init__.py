"""Structured Streaming jobs over the live feed of record changes and landed export files.

Jobs read their source as a stream, checkpoint progress in a caller-given
folder and write results that stay correct however the input is cut into
micro-batches and across restarts: every batch's write is keyed by its batch
id, so a batch replayed after a failure overwrites exactly what it wrote.
"""
