"""Models trained on the link graph. None uses page text or title text as a feature."""
