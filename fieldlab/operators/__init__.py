"""Reusable DataFrame operators: ordered scans, blocks and peaks, frame
accounting, profiling, encoding, intervals, window signals and evaluation."""
