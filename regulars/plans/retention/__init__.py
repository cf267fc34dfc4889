"""The resumable end-to-end retention pipeline, and batch scoring with its saved models."""
