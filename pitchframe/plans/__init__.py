"""Multi-step jobs that combine operators and publish their results."""
