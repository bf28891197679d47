"""DataFrame transformations over bars, reports, notifications and messages."""
