"""Structured Streaming jobs. Each stores its checkpoints and output in one folder and resumes from it on restart."""
