"""Readers for the landed and raw inputs."""
