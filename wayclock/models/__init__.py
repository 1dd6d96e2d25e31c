"""Models of a route's daily travel times, computed in NumPy and distributed by Spark over series, days and candidates."""
