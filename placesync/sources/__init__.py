"""Readers of the publisher's dumps and writers of stored tables."""
