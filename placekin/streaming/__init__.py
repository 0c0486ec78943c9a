"""Structured Streaming jobs that process files as they arrive in the input folder.

Each call processes all available data and returns the resulting table; the next call with the same
`output` resumes from its checkpoint. There are no watermarks, because edits must be counted however
late they arrive. State therefore grows with the feed until the next monthly rebuild resets it.
"""
