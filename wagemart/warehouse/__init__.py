"""Define, build, validate, publish and export the star schema."""
