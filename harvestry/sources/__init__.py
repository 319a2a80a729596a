"""Declared-schema readers for the stored inputs."""
