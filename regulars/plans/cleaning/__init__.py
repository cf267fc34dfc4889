"""Jobs that clean listings and orders and monitor input data quality."""
