"""Reading feeds and managing the catalog tables jobs write."""
