"""Jobs that process the item change log."""
