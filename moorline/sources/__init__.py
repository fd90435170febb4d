"""Readers for the feed and the port list, and table storage on any Hadoop file system."""
