"""DataFrame operators of the detection system."""
