"""Operators and queries that turn raw text, pages, chats and vectors into training data."""
