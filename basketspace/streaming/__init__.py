"""Streaming jobs. Each processes the files that have arrived since it last ran, then stops.

Rerunning with the same ``output_dir`` resumes from the checkpoint without data loss or duplicates.
"""
