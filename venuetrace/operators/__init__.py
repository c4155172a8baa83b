"""DataFrame-to-DataFrame jobs of visit logging and exposure tracing."""
