"""DataFrame-to-DataFrame operators over parsed posts, for batch and streams."""
