"""The lake's jobs as DataFrame-to-DataFrame functions, one module per layer."""
