"""Structured Streaming jobs that process input files incrementally.

Each job takes a session, an input folder and an output folder, processes any new files, and returns its
stored result. Rerunning it with the same output folder resumes from the checkpoint; with ``follow=True``
it runs until stopped. Data can arrive weeks late and must still be counted, so the jobs use no
watermarks and keep state on disk rather than on the heap.
"""
