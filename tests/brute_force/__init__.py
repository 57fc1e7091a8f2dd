"""Brute-force, pure-Python reference implementations that compute expected job results for small inputs."""
