"""The detector and its components. Spark fits them on the full input; only fixed-size parameters reach the driver."""
