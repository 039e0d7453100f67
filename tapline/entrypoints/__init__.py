"""Ready-to-run reports and jobs.

Every function takes a session and the folder holding the source tables
(``fetch_runs``, ``directory_pages``, ``bronze_lines``) and returns a
DataFrame. Jobs that write keep their tables in a fresh folder below the
session's shared checkpoint folder. A run date left out defaults to the
latest landed run date (or, for a refresh from pages, the earliest fetched
run date that has not been landed yet).
"""
