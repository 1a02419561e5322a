"""Restartable pipeline jobs that process flight data from source files to serving documents."""
