"""Structured Streaming versions of the batch jobs, which process files as they arrive.

Each job takes streaming DataFrames and a checkpoint folder and returns a ``DataStreamWriter``.
Pass it to :func:`daymend.streaming.feeds.run_available_now` to process the available data and stop,
or to :func:`daymend.streaming.feeds.start` to run continuously. Every job can be stopped at any
point and restarted from its checkpoint, and none drops late data.
"""
