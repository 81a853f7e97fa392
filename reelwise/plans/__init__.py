"""Film domain logic as DataFrame transformations, independent of paths and file formats."""
