"""Sales mart table definitions and the steps that load, validate and repair them."""
