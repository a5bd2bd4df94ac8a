"""Dry runs and checks that preview a deployment without modifying a workspace."""
