"""Default random seed and logical timestamps.

Jobs take the time and seed as arguments and never use the wall clock or an unseeded generator, so
retries and reruns produce the same rows. Scheduled runs pass their own logical time.
"""

from datetime import datetime

SEED = 42

# When the tables were extracted, and when the month covered by the change feeds ends.
EXTRACT_TIME = datetime(2025, 1, 1)
FEED_END = datetime(2025, 2, 1)
