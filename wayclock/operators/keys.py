"""Join and grouping keys used throughout the library."""

# A corridor in one direction.
ROUTE_KEY = ["corridor", "direction"]
ROUTE_DAY_KEY = [*ROUTE_KEY, "service_date"]

# Two consecutive sensors of a route, identified by their position in it.
LINK_KEY = [*ROUTE_KEY, "link_no"]
LINK_DAY_KEY = [*LINK_KEY, "service_date"]

# The road segment between two sensors. An edge shared by several routes is processed only once.
EDGE_KEY = ["from_node", "to_node"]
EDGE_DAY_KEY = [*EDGE_KEY, "service_date"]

SENSOR_DAY_KEY = ["node_id", "service_date"]

# Detections can only be matched within the same device and day.
DEVICE_DAY_KEY = ["mac_id", "service_date"]

# A route's time series for one weekday. Its days share a scaler and a model.
SERIES_KEY = ["route_id", "weekday"]
SERIES_DAY_KEY = [*SERIES_KEY, "service_date"]
