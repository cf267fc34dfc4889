"""Transform raw orders and listings into clean, classified, outlier-free orders and features."""
