"""Structured Streaming jobs for deeds.

Each job reads its input as a file stream, processes all available data, stops, and returns its updated table.
Rerunning with the same ``output_dir`` resumes from the checkpoint, so scheduled runs keep the table up to date.
Results are independent of batch boundaries, arrival order and restarts, and late data is never dropped.
"""
