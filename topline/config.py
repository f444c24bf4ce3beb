"""Business constants of the weekly and quarterly reports.

Every operator takes these as keyword defaults, so a caller can change any of them.
"""

from __future__ import annotations

# Trailing restatement windows, as (nearest, farthest) days back from the run date,
# both ends inclusive: the last 41 days, 90-100 days back and 365-375 days back.
RESTATEMENT_WINDOWS: tuple[tuple[int, int], ...] = ((0, 40), (90, 100), (365, 375))

# Freshness probe: look back this many days for the latest loaded date,
# and call a source stale when that date is more than MAX_LAG_DAYS old.
LOOKBACK_DAYS = 10
MAX_LAG_DAYS = 2

# The affiliate marketing channel of a transaction line.
AFFILIATE_CHANNEL = 6
# Click reason code of a valid (unfiltered) click.
VALID_CLICK_REASON = 0
# Device types counted as mobile; every other value, null included, is desktop.
MOBILE_DEVICE_TYPES: tuple[int, ...] = (2, 3)

# Sites whose sellers are business sellers only with a qualifying segment row.
SEGMENT_SITES: tuple[int, ...] = (0, 100, 15)
# Seller designation that marks a business seller on every other site.
BUSINESS_DESIGNATION = 2
# Qualifying segment rows: group codes 36 to 41 inclusive and these segment codes.
SEGMENT_GROUP_RANGE: tuple[int, int] = (36, 41)
SEGMENT_CODES: tuple[int, ...] = (1, 2, 3, 7, 8, 9, 13, 14, 15, 19, 20, 21, 25, 26, 27, 31, 32, 33)

# Publisher id used for sales credited to no publisher.
UNATTRIBUTED_PUBLISHER = -999
# Label given to a publisher without a business-model label.
UNKNOWN_LABEL = "Unknown"
# Length of the published leader lists.
TOP_N = 125
# Report markets, in publication order.
MARKETS: tuple[str, ...] = ("ES", "FR", "IT", "UK", "DE", "FRITES")
# Markets refreshed by the quarterly ranking job.
RANKING_JOB_MARKETS: tuple[str, ...] = ("ES", "FR")

# Report names in the control table.
WEEKLY_REPORT = "weekly_top"
RANKING_REPORT = "ranking"

# The grain of every daily table.
DAILY_KEY: tuple[str, ...] = ("dt", "program_id", "publisher_id")
