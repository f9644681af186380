"""Domain operators: ``DataFrame -> DataFrame`` functions over typed landing tables."""
