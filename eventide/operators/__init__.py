"""The analytics, as DataFrame-to-DataFrame functions."""
