"""Analyses over cleaned school records, one module per subject area.

Every operator takes a cleaned records ``DataFrame`` (see
``aulametrics.sources.records.clean_records``) and returns a ``DataFrame``;
none collects, caches or changes session settings.
"""
