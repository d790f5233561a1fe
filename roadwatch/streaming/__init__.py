"""Continuous report jobs: windows are emitted once, when they close."""
