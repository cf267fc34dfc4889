"""Tests for the corpus operators. All texts, chats and pages in them are synthetic."""
