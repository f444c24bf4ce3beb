"""The scheduled jobs: weekly refresh, full backfills, market publication and the quarterly ranking.

Jobs compose the operators, write the stored tables, and fetch a single status row
only where it decides whether to write.
"""
