"""Default forecast parameters. Each can be overridden in the functions that use it."""

from datetime import timedelta
from fractions import Fraction

SLOT_DURATION = timedelta(minutes=15)
LOOKBACK_WINDOW = timedelta(hours=2)
HORIZON = timedelta(hours=1)
TIME_ZONE = "Europe/London"

LIKELY_THRESHOLD = 0.5
WATCH_THRESHOLD = 0.25
TRAIN_FRACTION = Fraction(4, 5)

TRACK_WINDOW = timedelta(hours=24)
STALE_AFTER = timedelta(hours=3)
EARLY_DAYS = 3
USAGE_DAYS = 7
