"""Build, validate, store and incrementally load the five tables of the star schema."""
