"""Jobs that classify orders, remove outliers and derive order features."""
