"""Readers of landed lines, stored staging and landing listings; mart writers."""
