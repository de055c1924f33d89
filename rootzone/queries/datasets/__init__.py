"""End-to-end dataset builds, saved fitted state, split profiles and baseline models."""
