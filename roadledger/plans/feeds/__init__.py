"""Feed monitoring: failed requests and the fields actually present in responses."""
