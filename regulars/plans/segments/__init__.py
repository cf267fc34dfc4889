"""Jobs that segment customers and profile the segments."""
