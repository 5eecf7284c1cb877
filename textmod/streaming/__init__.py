"""Structured Streaming jobs of the moderation service.  Each builds a streaming DataFrame
from a stream of requests; ``run`` helpers start them with a checkpoint so that a stopped
query resumes without losing or repeating output."""
