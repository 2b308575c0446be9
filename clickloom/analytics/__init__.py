"""Reports and analyses implemented as DataFrame transformations.

``events``, ``pageviews``, ``native_sessions``, ``users`` and ``migrations`` are the source exports with business column
names, and may contain duplicate rows from redelivery. ``sessions`` are generated sessions.
"""
