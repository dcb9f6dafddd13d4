"""Reading inputs, writing outputs and storing intermediate results."""
