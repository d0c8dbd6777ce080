"""DataFrame-to-DataFrame operators of the sensor pipeline."""
