"""Reports on sensors, devices, links, routes and series, built from the operators."""
