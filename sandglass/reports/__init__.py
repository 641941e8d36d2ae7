"""DataFrame transformations that summarize and audit the fleet, its feeds and its alarms."""
