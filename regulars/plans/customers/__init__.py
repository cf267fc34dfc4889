"""Jobs that build customer-level metrics and features."""
