"""Jobs that modify deployed workspaces."""
