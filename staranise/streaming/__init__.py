"""Structured Streaming feeds that incrementally update tables as export files arrive.

A feed is a function that returns an unstarted stream writer, so the caller chooses the trigger. Feeds do not use
watermarks: rows can arrive arbitrarily late, and one mistyped date would advance a watermark by years.
"""
