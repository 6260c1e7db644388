"""Specs, the manifest, and the plans that load and publish a warehouse."""
