"""The default reporting period for jobs.

Jobs never read the system clock, so reruns are deterministic.
"""

from sandglass.functions.clock import parse_epoch_ms

# Time of the initial deadlines snapshot and the start of the feeds.
START_MS = parse_epoch_ms("2024-10-01")

# As-of time for snapshots and outlooks, and the cutoff for model training data.
REPORT_MS = parse_epoch_ms("2024-10-22")

# The feeds are complete up to this time.
END_MS = parse_epoch_ms("2024-11-12")
