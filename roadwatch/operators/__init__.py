"""The traffic reports, each a DataFrame-to-DataFrame function."""
