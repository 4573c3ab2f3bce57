"""Runnable jobs: each takes a session and a data folder, reads the raw tables there, and
returns its result as a DataFrame. Side outputs go under the session's checkpoint folder."""
